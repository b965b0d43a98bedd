"""The warehouse: silver cleansing, gold star schema, analysis, quality checks and loads."""
