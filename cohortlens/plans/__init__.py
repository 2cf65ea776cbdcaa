"""Jobs over a folder of tables: reports, ingest, exports, refreshes."""
