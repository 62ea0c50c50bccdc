"""Reports on lakehouse metadata: tables, views, materializations and jobs."""
