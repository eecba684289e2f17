"""Physical plans: the parse stays in the JVM, runs once, and reports aggregate before shuffling."""

from qadump.analytics import votes
from qadump.operators.validate import check_lines, typed_rows
from qadump.schemas import POSTS
from qadump.sources.dump import Dump


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_once_without_python(spark, tiny):
    typed = typed_rows(check_lines(Dump(spark, tiny).lines("Posts"), POSTS), POSTS).where("Score > 0")
    plan = _plan(typed)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # one per-value decoder and one element-content check
    assert plan.count("from_xml") == 2


def test_votes_by_type_aggregates_before_join(spark, tiny):
    plan = _plan(votes.votes_by_type(spark, tiny))
    assert "BroadcastHashJoin" in plan
    assert plan.count("HashAggregate") >= 2  # partial and final


def test_scan_moves_no_lines(spark, tiny):
    assert "Exchange" not in _plan(Dump(spark, tiny).lines("Votes"))


def _final_plan(df):
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return text


def test_each_table_is_scanned_once_per_report(spark, tiny):
    from qadump.analytics import posts, profile, users
    assert _final_plan(posts.answer_count_mismatch(spark, tiny)).count("FileScan parquet") == 1
    assert _final_plan(posts.accepted_answer_integrity(spark, tiny)).count("FileScan parquet") == 1
    assert _final_plan(profile.dangling_reference_report(spark, tiny)).count("FileScan parquet") == 8
    assert _final_plan(users.user_activity_summary(spark, tiny)).count("FileScan parquet") == 5


def test_large_file_is_read_in_several_pieces(spark, scratch):
    import os
    from qadump.sources.dump import scan_dump_lines
    # A made-up dump file of about 2 MB.
    path = os.path.join(scratch, "Votes.xml")
    with open(path, "w") as fh:
        fh.write('<?xml version="1.0" encoding="utf-8"?>\n<votes>\n')
        for i in range(40000):
            fh.write(f'  <row Id="{i}" PostId="{i % 50}" VoteTypeId="2" />\n')
        fh.write("</votes>\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        lines = scan_dump_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 4
        assert lines.count() == 40003
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_reloaded_values_are_looked_up_once(spark):
    from qadump.schemas import VOTES
    from qadump.sources.jsonl import check_jsonl_lines, jsonl_typed_rows
    lines = spark.createDataFrame([(1, '{"Id":"5","PostId":"6","VoteTypeId":"2","CreationDate":"2020-01-01"}')],
                                  "line_no bigint, line string")
    typed = jsonl_typed_rows(check_jsonl_lines(lines, VOTES), VOTES)
    assert [(r.Id, r.PostId, r.VoteTypeId, r.UserId) for r in typed.collect()] == [(5, 6, 2, None)]
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("SchemaOfVariant.schemaOfVariant(") == len(VOTES.names)
