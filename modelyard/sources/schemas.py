"""Declared schemas of the workspace tables. BIGINT timestamps are epoch milliseconds in UTC."""

_STRING_ENTRIES_TYPE = "ARRAY<STRUCT<key: STRING, value: STRING>>"

SCHEMAS = {
    "projects": """
        id BIGINT, name STRING, description STRING, catalog STRING, schema STRING, git_url STRING,
        training_notebook STRING""",
    "eol_definitions": "id BIGINT, project_id BIGINT, name STRING, sql_definition STRING",
    "feature_lookups": "id BIGINT, project_id BIGINT, eol_id BIGINT, name STRING, features ARRAY<STRING>",
    "experiments": "experiment_id STRING, name STRING, artifact_location STRING, lifecycle_stage STRING",
    "experiment_runs": f"""
        run_id STRING, experiment_id STRING,
        info STRUCT<run_name: STRING, status: STRING, start_time: BIGINT, end_time: BIGINT>,
        data STRUCT<
            metrics: ARRAY<STRUCT<key: STRING, value: DOUBLE>>, params: {_STRING_ENTRIES_TYPE}, tags: {_STRING_ENTRIES_TYPE}>""",
    "metric_points": "run_id STRING, key STRING, value DOUBLE, step BIGINT, timestamp BIGINT",
    "logged_models": f"""
        model_id STRING, experiment_id STRING,
        info STRUCT<
            name: STRING, creation_timestamp: BIGINT, last_updated_timestamp: BIGINT, user_id: STRING,
            description: STRING, metrics: ARRAY<STRUCT<key: STRING, value: DOUBLE, dataset_name: STRING>>,
            parameters: {_STRING_ENTRIES_TYPE}>""",
    "jobs": """
        job_id BIGINT, created_time BIGINT, creator_user_name STRING,
        settings STRUCT<
            name: STRING, run_as: STRUCT<user_name: STRING>, max_concurrent_runs: INT, timeout_seconds: INT,
            schedule: STRUCT<quartz_cron_expression: STRING>, email_notifications: STRING,
            webhook_notifications: STRING, continuous: STRUCT<enabled: BOOLEAN>, tags: MAP<STRING, STRING>>""",
    "job_runs": """
        run_id BIGINT, job_id BIGINT, run_name STRING, state STRUCT<life_cycle_state: STRING, result_state: STRING>,
        start_time BIGINT, end_time BIGINT, fetched_at TIMESTAMP_NTZ""",
    "customer_features": """
        customer_id BIGINT, membership_tier STRING, age INT, page_views_count_30days BIGINT, home_area STRING,
        interests ARRAY<STRING>, account_note STRING""",
    "observations": """
        observation_id BIGINT, customer_id BIGINT, observed_at TIMESTAMP_NTZ, channel STRING, basket_value DOUBLE,
        repurchased INT, next_spend DOUBLE""",
    "write_requests": f"""
        request_id BIGINT, requested_at TIMESTAMP_NTZ, action STRING, project_id BIGINT, lookup_id BIGINT,
        run_id STRING, name STRING, old_name STRING, description STRING, catalog STRING, schema STRING,
        git_url STRING, training_notebook STRING, sql_definition STRING, eol_id_text STRING,
        features ARRAY<STRING>, table_name STRING, list_index INT, experiment_name STRING,
        artifact_location STRING, tags {_STRING_ENTRIES_TYPE}, status STRING, end_time TIMESTAMP_NTZ,
        param_key STRING, param_value STRING""",
    "taxi_trips": """
        trip_id BIGINT, picked_up_at TIMESTAMP_NTZ, pickup_zone STRING, dropoff_zone STRING, distance_km DOUBLE,
        fare DOUBLE""",
}
