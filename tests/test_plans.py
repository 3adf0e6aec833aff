"""Physical plans: filters and pruning reach the scan, small lookups broadcast, no Python outside inference."""

from intentarena import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_digest_reads_only_needed_columns(spark, data_root):
    from intentarena.operators import responses
    from intentarena.sources.tables import read_table

    calls = read_table(spark, f"{data_root}/sf0.01", "verify_calls")
    plan = _plan(responses.status_table(calls))
    assert "ReadSchema: struct<call_id:bigint,run_tag:string,model:string,http_status:int,body:string>" in plan
    stored = _plan(jobs.failure_rate_by_hour(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<model:string,sent_at:timestamp,status:string>" in stored


def test_log_rows_are_selected_before_parsing(spark, data_root):
    plan = _plan(jobs.canary_health(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(sample_id,1)" in plan
    plan = _plan(jobs.label_routing_policy(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(run_tag,0.9)" in plan


def test_lookup_tables_are_broadcast(spark, data_root):
    plan = _plan(jobs.label_code_lookup(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_no_python_stage_in_reports(spark, data_root):
    root = f"{data_root}/sf0.01"
    for job in (jobs.cost_summary_by_model, jobs.model_leaderboard, jobs.ensemble_majority_vote, jobs.generated_sentences):
        plan = _plan(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
