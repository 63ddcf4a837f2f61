"""Jobs over a folder of input tables: each takes (spark, tables_dir) or explicit paths."""
