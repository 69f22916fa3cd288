"""Small in-memory tables for tests."""

from wrenchline.schema import ALL_TABLES
from wrenchline.sources.tables import Tables


def make_db(spark, **tables):
    """A Tables mapping built from small row lists (missing tables are empty)."""
    frames = {}
    for name, spec in ALL_TABLES.items():
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(
            [tuple(r.get(c) for c in spec.columns) if isinstance(r, dict) else r for r in rows],
            spec.schema)
    return Tables(spark, None, frames)
