-- uses: ingest_bar_files
SELECT * FROM ingest_bar_files
