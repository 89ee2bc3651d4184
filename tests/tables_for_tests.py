"""Small tables built by the tests themselves, with the declared schemas."""

from rangekit.sources.schemas import SCHEMAS


def frame(spark, name, rows):
    """A DataFrame of table ``name`` from dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
