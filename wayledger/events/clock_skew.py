"""Reconstruct event order from status links when clock skew between services puts events out of order.

An entity's events are edges from `previous_status` to `new_status`, and its true history is an Eulerian walk.
The walk is built with joins, so lifecycles of any length are handled alike and none is confined to a single task.
The algorithm keeps links already present in clock order, pairs the unmatched endpoints, and splices in the
resulting cycles (Atallah and Vishkin, "Finding Euler tours in parallel", 1984).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from wayledger.events.deliveries import (
    ENTITY_KEY,
    EVENT_ORDER,
    get_lifecycle_events,
    filter_lifecycle_deliveries,
)
from wayledger.functions.values import is_distinct_from
from wayledger.operators.graphs import connected_components, find_roots
from wayledger.operators.joins import lookup_join
from wayledger.operators.latest import first_per_key
from wayledger.operators.ordered import (
    OrderedGroups,
    lead_scan,
    max_before,
    max_overall,
    lag_scan,
    sum_before,
)
from wayledger.operators.unions import union_by_name
from wayledger.scratch import materialize

_STATUS_KEY = [*ENTITY_KEY, "status"]


def order_by_status_links(log: DataFrame) -> DataFrame:
    """Return lifecycle events numbered in clock order (`clock_no`) and status link order (`true_no`).

    Link order overrides clock order only if it closes a gap or moves the creation event first. It never reverses
    events from one service whose timestamps and sequence numbers agree: that indicates a missing event, so the
    entity keeps its clock order. `is_linked` is false wherever a gap remains.
    """
    clock_order = OrderedGroups(
        filter_lifecycle_deliveries(log), ENTITY_KEY, EVENT_ORDER
    )
    events = _with_clock_order(
        get_lifecycle_events(log, "previous_status", "source_service"), clock_order
    )
    events = materialize(events, "clock-order")

    broken_chains = materialize(
        _with_creation_flag(
            _with_runs(events.filter("is_broken"), clock_order), events
        ),
        "broken",
    )
    reordered_df = events.filter("is_broken").join(
        _filter_accepted_orders(_propose_order(broken_chains)), "event_id", "left"
    )
    combined_df = union_by_name([reordered_df, events.filter(~col("is_broken"))])
    true_no = coalesce("true_no", "clock_no")
    return combined_df.select(
        *(
            "entity_type",
            "entity_id",
            "event_id",
            "occurred_at",
            "previous_status",
            "new_status",
            "clock_no",
        ),
        true_no.alias("true_no"),
        (true_no != col("clock_no")).alias("was_moved"),
        coalesce("is_linked", ~col("has_gap")).alias("is_linked"),
    )


def _with_clock_order(events: DataFrame, clock_order: OrderedGroups) -> DataFrame:
    """Add `clock_no`, `has_gap` and `is_broken`, which flags all events of an entity with a gap and a non-null key."""
    events = clock_order.annotate(
        events, earlier=sum_before(lit(1)), status=lag_scan(col("new_status"))
    )
    has_gap = isnotnull("status") & is_distinct_from("previous_status", "status")
    events = events.withColumns(
        {"clock_no": col("earlier") + 1, "has_gap": has_gap}
    ).drop("earlier", "status")
    has_entity_key = isnotnull("entity_id") & isnotnull("entity_type")
    return clock_order.annotate(
        events, is_broken=max_overall(col("has_gap") & has_entity_key)
    )


def _with_runs(events: DataFrame, clock_order: OrderedGroups) -> DataFrame:
    """Assign each event a `node` ID and a `run`: a gap-free sequence in clock order, identified by its first node.

    `parent` is the previous node in the run, and `ends_run` flags the last node.
    """
    nodes = events.withColumn("node", concat(lit("event "), "event_id"))
    nodes = clock_order.annotate(
        nodes,
        before=lag_scan(struct("node")),
        after=lead_scan(struct("previous_status")),
    )
    parent = when(~col("has_gap"), col("before.node"))
    nodes = nodes.withColumns(
        {
            "parent": parent,
            "ends_run": is_distinct_from("new_status", "after.previous_status"),
        }
    )
    run_start = when(isnull("parent"), struct("clock_no", "node"))
    nodes = clock_order.annotate(
        nodes.drop("before", "after"), last_start=max_before(run_start)
    )
    return nodes.withColumn("run", coalesce(run_start, "last_start")["node"]).drop(
        "last_start"
    )


def _with_creation_flag(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Add `is_creation` for events that enter an initial status with a null `previous_status`.

    If most `events` entering a status have a previous status, a null is treated as missing data instead.
    """
    by_status = events.groupBy("entity_type", "new_status")
    statuses = by_status.agg(
        (2 * count("previous_status") <= count("*")).alias("is_initial")
    )
    flagged_df = lookup_join(rows, statuses, ["entity_type", "new_status"])
    return flagged_df.withColumn(
        "is_creation", col("is_initial") & isnull("previous_status")
    )


def _propose_order(events: DataFrame) -> DataFrame:
    """Add `true_no`, numbering the walk with the creation event first and the others by their earliest event."""
    steps = _splice_cycles(_build_transition_steps(events))
    # Break each isolated cycle at its earliest event.
    is_cycle_start = col("walk.is_loop") & (col("clock_no") == col("walk.first_no"))
    parent_links = steps.filter(isnotnull("parent") & ~is_cycle_start).select(
        "node", "parent", lit(1).alias("distance")
    )
    sort_keys_df = steps.join(find_roots(parent_links), "node", "left").select(
        "event_id", "walk.lacks_creation", "walk.first_no", "distance"
    )
    keyed_events = materialize(
        events.drop("node", "parent", "run", "ends_run").join(sort_keys_df, "event_id"),
        "walks",
    )
    return OrderedGroups(keyed_events, ENTITY_KEY, sort_keys_df.columns[1:]).number(
        keyed_events, "true_no"
    )


def _build_transition_steps(events: DataFrame) -> DataFrame:
    """Build a `node` for each transition out of a `status`, with the incoming event, if any, as its `parent`.

    The n-th unmatched outgoing transition is paired with the n-th unmatched incoming one. Any remaining incoming
    transition gets a sentinel node with no event, so a cycle can also be spliced onto the end of a walk.
    `component` is initialized to the step's run, and `parent_run` is the run that precedes it after pairing.
    """
    status = col("previous_status").alias("status")
    outgoing_columns = [
        *ENTITY_KEY,
        status,
        "node",
        "event_id",
        "clock_no",
        "is_creation",
        col("run").alias("component"),
    ]
    incoming_columns = [
        *ENTITY_KEY,
        "new_status AS status",
        "node AS parent",
        "run AS parent_run",
        "clock_no",
    ]
    outgoing_df, incoming_df = (
        OrderedGroups(transitions, _STATUS_KEY, ["clock_no"]).number(
            transitions, "turn"
        )
        for transitions in (
            events.filter(isnull("parent")).select(outgoing_columns),
            events.filter("ends_run").selectExpr(incoming_columns),
        )
    )
    paired_df = outgoing_df.join(
        incoming_df.drop("clock_no"), [*_STATUS_KEY, "turn"], "full"
    ).drop("turn")
    node = coalesce("node", concat(lit("end after "), "parent"))
    paired_df = paired_df.withColumns(
        {"node": node, "component": coalesce("component", "parent_run")}
    )
    return union_by_name(
        [
            events.filter(isnotnull("parent")).select(*outgoing_columns, "parent"),
            paired_df,
        ]
    )


def _splice_cycles(steps: DataFrame) -> DataFrame:
    """Splice cycles until none shares a status with another walk, and return the steps with their `walk`.

    Each iteration merges every cycle into the lowest-ranked walk it intersects. Rotating the parent pointers
    of the steps that meet at a status combines their walks into one. Entities with nothing to splice have
    converged and are excluded from later iterations.
    """
    steps = materialize(steps, "steps")
    steps = _with_walks(
        steps.drop("parent_run"),
        steps.filter(isnotnull("parent")).select("component", "parent_run"),
    )
    converged_dfs = []
    while not (
        splice_points := materialize(_find_splice_points(steps), "loops")
    ).isEmpty():
        active_entities = splice_points.select(*ENTITY_KEY).distinct()
        converged_dfs.append(
            lookup_join(steps, active_entities, ENTITY_KEY, "left_anti")
        )
        steps = lookup_join(steps, active_entities, ENTITY_KEY, "left_semi").join(
            _reassign_parents(splice_points), "node", "left"
        )
        parent = when(isnull("new"), col("parent")).otherwise(col("new.parent"))
        steps = steps.withColumn("parent", parent).drop("new", "walk")
        steps = _with_walks(steps, splice_points.select("component", "host_component"))
    return union_by_name([*converged_dfs, steps])


def _find_splice_points(steps: DataFrame) -> DataFrame:
    """Find a splice point for each cycle that intersects a lower-ranked walk.

    The host is the lowest-ranked such walk. Return the cycle's first step that intersects it, with the host's step.
    """
    columns = ["walk", "node", "parent", "component"]
    candidate_steps = lookup_join(
        steps,
        steps.filter("walk.is_loop").select(*ENTITY_KEY).distinct(),
        ENTITY_KEY,
        "left_semi",
    )
    host_steps = first_per_key(
        candidate_steps.select(*_STATUS_KEY, *columns), _STATUS_KEY
    )
    intersections = lookup_join(
        steps.filter("walk.is_loop"),
        host_steps.toDF(*_STATUS_KEY, *(f"host_{name}" for name in columns)),
        _STATUS_KEY,
    )
    # Cycles from different entities can have equal ranks, so only `component` uniquely identifies a cycle.
    return first_per_key(
        intersections.filter("host_walk < walk"),
        ["component"],
        ["host_walk", "clock_no"],
    )


def _reassign_parents(splice_points: DataFrame) -> DataFrame:
    """Rotate parents among the host and cycle nodes at each status. Return each `node` with its parent in `new`."""
    host_nodes = splice_points.selectExpr(
        *_STATUS_KEY, "host_node AS node", "host_parent AS parent"
    ).distinct()
    splice_nodes = host_nodes.unionByName(splice_points.select(host_nodes.columns))
    lagged_df = OrderedGroups(splice_points, _STATUS_KEY, ["node"]).annotate(
        splice_nodes, passed=lag_scan(struct("parent"))
    )
    last_parents = splice_nodes.groupBy(_STATUS_KEY).agg(
        max_by(struct("parent"), "node").alias("last")
    )
    return lookup_join(lagged_df, last_parents, _STATUS_KEY).select(
        "node", coalesce("passed", "last").alias("new")
    )


def _with_walks(steps: DataFrame, component_pairs: DataFrame) -> DataFrame:
    """Merge each pair of components and add `walk`, a struct that sorts open walks before cycles."""
    component_mapping = connected_components(
        component_pairs.toDF("node", "neighbor")
    ).toDF("component", "merged")
    labelled_df = lookup_join(steps, component_mapping, ["component"]).withColumn(
        "component", coalesce("merged", "component")
    )
    labelled_df = materialize(labelled_df.drop("merged"), "components")
    walk = struct(
        bool_and(isnotnull("parent")).alias("is_loop"),
        (count_if("is_creation") == 0).alias("lacks_creation"),
        F.min("clock_no").alias("first_no"),
    )
    walks = labelled_df.groupBy("component").agg(walk.alias("walk"))
    return materialize(lookup_join(labelled_df, walks, ["component"]), "steps")


def _filter_accepted_orders(proposed_df: DataFrame) -> DataFrame:
    """Return (event_id, true_no, is_linked) for entities whose proposed order is valid and improves on clock order."""
    proposed_df = materialize(proposed_df, "proposed")
    lagged_df = OrderedGroups(proposed_df, ENTITY_KEY, ["true_no"]).annotate(
        proposed_df, status=lag_scan(col("new_status"))
    )
    sequenced_clock_no = when(
        isnotnull("source_service") & isnotnull("sequence_number"), col("clock_no")
    )
    annotated_df = OrderedGroups(
        proposed_df, [*ENTITY_KEY, "source_service"], ["true_no"]
    ).annotate(
        lagged_df.withColumn(
            "is_linked", isnull("status") | equal_null("previous_status", "status")
        ),
        latest_no=max_before(sequenced_clock_no),
        highest_counter=max_before(col("sequence_number")),
    )
    is_reversed = (col("latest_no") > sequenced_clock_no) & (
        col("highest_counter") > col("sequence_number")
    )
    closes_gap = count_if(~col("is_linked")) < count_if("has_gap")
    moves_creation_first = bool_or(
        col("is_creation") & (col("true_no") == 1) & (col("clock_no") > 1)
    )
    is_accepted = (closes_gap | moves_creation_first) & (count_if(is_reversed) == 0)
    accepted_entities = (
        annotated_df.groupBy(*ENTITY_KEY)
        .agg(is_accepted.alias("is_accepted"))
        .filter("is_accepted")
    )
    return lookup_join(annotated_df, accepted_entities, ENTITY_KEY, "left_semi").select(
        "event_id", "true_no", "is_linked"
    )
