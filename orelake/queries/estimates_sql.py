"""DuckDB reference SQL for the sketch-based queries that have exact results."""

from orelake.queries.estimates import JOIN_AND_GROUP_KEYS

HOT_KEYS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, trim({name}, ' ') AS key_value,
        count(*) AS approx_rows, (SELECT count(*) FROM {table}) AS table_rows
    FROM {table} WHERE key_value <> '' GROUP BY key_value
    HAVING 200 * count(*) >= (SELECT count(*) FROM {table})"""
    for table, names in JOIN_AND_GROUP_KEYS.items()
    for name in names
)
