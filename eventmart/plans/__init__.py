"""Ready jobs of the form ``job(spark, tables_folder) -> DataFrame``.

- ``engagement``: staging, the impressions spine and the engagement marts.
- ``ingestion``: validation, landing, rejects and raw-log loading.
- ``refresh``: incremental refresh, upsert, backfill, replay and their audits.
- ``reports``: product analytics over staged events and the spine.
- ``hygiene``: raw-log volume, repeats, retries, schema drift, hashing.
- ``models``: session views, the not-null audit and spec-driven marts.
"""
