import shlex
from collections import Counter

import pytest

from clickloom.cli import main
from tests import golden
from tests.compare import data_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns the captured stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


def test_batch_jobs_process_generated_logs(spark, run, tmp_path):
    golden.write_log(tmp_path / "products", [golden.SOAP, golden.GUM])
    golden.write_log(tmp_path / "referrers", ["Mail", "Internal"])
    layout_args = "--layout visitor_first"
    list_args = "--products @/products --referrers @/referrers"
    run(f"generate 400 {list_args} --to-logs @/logs --pages 1 {layout_args}")

    run(f"batch @/logs @/counts --hourly --output @/visitors {layout_args}")
    text = "".join(
        (tmp_path / "logs" / name).read_text() for name in data_files(tmp_path / "logs")
    )
    events = [line.split("\t") for line in text.splitlines()]
    visits = {
        (fields[6], int(fields[0]) // 3_600_000 * 3_600_000, fields[4])
        for fields in events
    }
    visitor_counts = spark.read.parquet(f"{tmp_path}/visitors").collect()
    assert {row[:2]: row[2] for row in visitor_counts} == Counter(
        visit[:2] for visit in visits
    )
    total_expr = "sum(purchase_count + add_to_cart_count + page_view_count)"
    assert "|400 " in run(f"sql @/logs 'SELECT {total_expr} FROM activityByProduct'")
    assert "true" in run("validate @/logs")
    run(f"incremental @/logs @/hourly {layout_args}")
    original = tmp_path / "logs" / min(data_files(tmp_path / "logs"))
    (tmp_path / "logs" / "shipped-again").write_bytes(original.read_bytes())
    run(f"load @/logs @/loaded --skip-resent {layout_args}")
    assert (
        spark.read.parquet(f"{tmp_path}/loaded/events")
        .filter("page = 'Page-0'")
        .count()
        == 400
    )


def test_streaming_and_archive_maintenance_commands(spark, run, tmp_path):
    for batch in golden.BATCHES:
        golden.deliver(tmp_path / "inbox", batch)
        output = run(
            "stream --messages @/inbox --archive @/archive --checkpoint @/done --drain"
        )
    assert "Batch 1" in output
    assert run("audit @/archive").count("weblogs-text") == 4
    assert run("compact @/archive") == "merged 4 files\n"
    assert run("view @/archive @/view") == "refreshed 2 hours\n"
    assert run("expire @/archive --keep-hours 0") == "expired 2 files\n"
    run(
        "maintain running-counts @/totals --messages @/inbox --checkpoint @/other --drain"
    )
    assert spark.read.parquet(f"{tmp_path}/totals").count() == 3
    run("health @/intake --messages @/inbox --checkpoint @/third --drain")
    assert spark.read.parquet(f"{tmp_path}/intake/dead_letters").count() == 1


def test_streaming_tables_respect_layout_option(spark, run, tmp_path):
    golden.deliver(tmp_path / "inbox", range(len(golden.LINES)))
    source_args = (
        "--messages @/inbox --layout visitor_first --checkpoint @/done --drain"
    )
    run(f"maintain sessions @/sessions {source_args}")
    visitors = {
        row.visitor for row in spark.read.parquet(f"{tmp_path}/sessions").collect()
    }
    assert visitors == {"Page-1", "Page-2", "Page-3", "Page-4"}


def test_query_preview_respects_row_limit(run, rough_dir):
    assert "only showing top 3 rows" in run(
        f"query activity_by_product {rough_dir} --rows 3"
    )
