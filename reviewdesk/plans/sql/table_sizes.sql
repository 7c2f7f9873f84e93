-- uses: source_tables_load
SELECT DISTINCT table_name, row_count FROM source_tables_load
