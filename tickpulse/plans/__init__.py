"""The model DAG: staging views, mart tables and the jobs that build them."""
