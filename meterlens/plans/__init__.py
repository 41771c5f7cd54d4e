"""End-to-end jobs. Each query function takes ``(spark, root)``, where ``root`` is the
folder holding the landing tables, and returns a DataFrame; report jobs also have writers
that put the rows in a timestamped folder."""
