"""Jobs of ``(spark, tables_dir)``: each reads landed tables and composes operators."""
