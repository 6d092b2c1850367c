"""Analytics on the append-only event log: state, history, journeys, payloads and delivery health."""
