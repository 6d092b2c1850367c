"""Raw input readers and table writers that make interrupted jobs safe to rerun."""
