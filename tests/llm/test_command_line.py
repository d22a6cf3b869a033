from joblens import cli
from joblens.llm.jobs import JOBS
from joblens.llm.periodic_runs import RunDetector
from joblens.llm.session import SMALL_BATCH_CONFIG
from tests.support import read_stored_table


def test_output_table_is_named_after_job(spark, small_dir, out_dir):
    assert (
        cli.main(
            ["formatted_conversations", "--input", small_dir, "--output", out_dir],
            jobs=JOBS,
        )
        == 0
    )
    conv_ids = read_stored_table(small_dir, "conversations")["conv_id"].unique()
    assert read_stored_table(out_dir, "formatted_conversations").num_rows == len(
        conv_ids
    )


def test_batch_size_is_set_only_by_jobs_and_only_when_unset(
    spark, small_dir, configure
):
    (config_key,) = SMALL_BATCH_CONFIG
    configure({config_key: "1000"})
    JOBS["document_loops"](spark, small_dir)
    assert spark.conf.get(config_key) == "1000"
    spark.conf.unset(config_key)
    RunDetector().transform(spark.sql("SELECT 'a a' AS text"))
    assert spark.conf.get(config_key, None) is None
    JOBS["document_loops"](spark, small_dir)
    assert spark.conf.get(config_key) == SMALL_BATCH_CONFIG[config_key]
