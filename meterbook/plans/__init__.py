"""End-to-end jobs: the import plan and ready-made jobs over a folder of
tables, each with reference SQL where SQL can state its result."""
