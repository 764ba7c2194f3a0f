"""End-to-end CLI tests, from a synthetic CSV export to validated reports."""

import pytest

from clickmill.cli.main import main
from clickmill.menu import get_all_queries
from tests.support.rows import collect_sorted_rows

EXPORT_CSV = """\
event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2019-10-01 09:00:00 UTC,view,10,1,home.kitchen,acme,4.00,70,a
2019-10-01 09:01:00 UTC,purchase,10,1,home.kitchen,acme,4.00,70,a
2019-10-01 09:01:00 UTC,purchase,10,1,home.kitchen,acme,4.00,70,a
2019-10-01 10:00:00 UTC,purchase,10,1,home.kitchen,acme,4.00,71,b
2019-10-02 09:00:00 UTC,view,10,1,home.kitchen,acme,40.00,140,c
2019-10-02 09:05:00 UTC,view,11,,,,"12,50",guest,d
"""


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("home")
    (base_dir / "export.csv").write_text(EXPORT_CSV)
    return base_dir


@pytest.fixture(scope="module")
def call(spark, home):
    """Return a CLI runner that expands ``~`` to the test directory."""
    return lambda line: main(
        [arg.replace("~", str(home)) for arg in line.split()], spark
    )


@pytest.fixture(scope="module")
def stored(spark, home):
    return lambda table, *columns: collect_sorted_rows(
        spark.read.parquet(str(home / table)), *columns
    )


@pytest.fixture(scope="module", autouse=True)
def lake(call):
    assert call("sample ~/export.csv ~/sample --modulus 70") == 0
    assert call("publish ~/sample ~/log --strict") == 0
    assert call("run ~/log ~/lake --last-day 2019-10-02") == 0


def test_sampled_events_are_aggregated_into_daily_metrics(stored):
    assert stored("lake/gold/daily_metrics", "views", "purchases", "revenue") == [
        (1, 0, 0.0),
        (1, 1, 4.0),
    ]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("validate ~/export.csv", "price: 1 (first in row 7), user_id: 1"),
        ("publish ~/export.csv ~/unused --strict", "Unreadable values"),
        ("gate ~/lake/silver --last-day 2019-10-01", "daily_day_count, date_in_range"),
        ("run ~/log ~/lake --stages check", "Failed quality checks: daily_day_count"),
    ],
)
def test_invalid_data_exits_with_code_one_and_logs_reason(
    call, caplog, line, complaint
):
    assert call(line) == 1
    assert complaint in caplog.text


@pytest.mark.parametrize(
    ("line", "table", "n_rows"),
    [
        ("load ~/export.csv ~/history", "history", 6),
        ("publish ~/export.csv ~/trial --limit 2", "trial", 2),
        ("land ~/log ~/landed", "landed/table", 4),
        (
            "run ~/log ~/other --changed-only --expected-days 2",
            "other/gold/category_funnel",
            1,
        ),
        ("quarantine ~/lake/bronze/table ~/rejects", "rejects", 1),
        ("merge ~/lake/bronze/table ~/merged", "merged", 3),
        (
            "backfill ~/lake/bronze/table ~/refilled 2019-10-02 2019-10-05",
            "refilled",
            1,
        ),
        ("products ~/lake/bronze/table ~/products", "products", 1),
        ("warehouse ~/lake/silver ~/star", "star/facts", 3),
        ("compact silver ~/lake/silver", "lake/silver", 3),
        ("release ~/lake/silver ~/sound ~/held --last-day 2019-10-01", "sound", 2),
        ("live silver ~/lake/bronze/table ~/live", "live/table", 3),
        ("live visits ~/lake/silver ~/visits", "visits/table", 2),
        ("price-check ~/lake/bronze/table ~/lake/silver ~/alerts", "alerts/table", 1),
    ],
)
def test_jobs_write_output_tables(call, stored, line, table, n_rows):
    assert call(line) == 0
    assert len(stored(table)) == n_rows


@pytest.mark.parametrize(
    ("line", "text"),
    [
        ("smoke ~/log", "purchase"),
        ("smoke ~/log", "2019-10-01 09:01:00 UTC"),
        ("volume ~/lake/bronze/table", "2019-10-02"),
        (
            "sample ~/export.csv ~/again",
            "6 rows read, 4 kept, from 2019-10-01 09:00:00 UTC to 2019-10-02 09:00:00 UTC",
        ),
        (
            "publish ~/export.csv ~/echo",
            "Published 6 messages, up to 2019-10-02 09:05:00 UTC",
        ),
        ("run ~/log ~/counted --stages land clean", "4 rows read, 3 kept, 1 dropped"),
    ],
)
def test_reports_are_printed_to_stdout(call, capsys, line, text):
    assert call(line) == 0
    assert text in capsys.readouterr().out


def test_current_command_applies_all_changelog_entries(call, stored):
    for _ in range(2):
        assert call("products ~/lake/bronze/table ~/catalog") == 0
    assert call("current products ~/catalog --output ~/catalog-now") == 0
    assert stored("catalog-now", "product_id", "price") == [(10, 40.0)]


def test_sample_reports_file_missing_user_id_and_preserves_existing_output(
    call, home, caplog
):
    (home / "mixed").mkdir()
    (home / "mixed" / "sound.csv").write_text(EXPORT_CSV)
    (home / "mixed" / "odd.csv").write_text("event_time,uid\nx,70\n")
    assert call("sample ~/mixed ~/guarded") == 0
    assert "odd.csv, which lacks user_id" in caplog.text
    files_before = sorted((home / "guarded").iterdir())
    for args in (
        "~/mixed --strict",
        "~/mixed --strict --whole-records",
        "~/mixed/odd.csv",
    ):
        assert call(f"sample {args} ~/guarded") == 1
    assert sorted((home / "guarded").iterdir()) == files_before


def test_sample_and_load_handle_extra_columns_and_multiline_values(call, home, stored):
    header = "channel,brand,user_id,event_time\n"
    expected_record = 'web,"two\n\nlines, ""70""",70,t\n'
    (home / "wide.csv").write_text(f'{header}app,"x\n,,70",71,t\n{expected_record}')
    assert call("sample ~/wide.csv ~/wide --whole-records") == 0
    assert [file.read_text() for file in (home / "wide").rglob("part-*")] == [
        header + expected_record
    ]
    assert call("load ~/wide ~/wide-history --multi-line") == 0
    assert stored("wide-history", "brand", "user_id") == [('two\n\nlines, "70"', 70)]


def test_reconcile_reports_dates_where_silver_lags_bronze(call, caplog):
    assert call("reconcile ~/lake") == 0
    assert call("publish ~/sample ~/growing --limit 3") == 0
    assert call("run ~/growing ~/stale --stages land clean summarise") == 0
    assert call("publish ~/sample ~/growing") == 0
    assert call("run ~/growing ~/stale --stages land") == 0
    assert call("reconcile ~/stale") == 1
    mismatch_messages = [
        message for message in caplog.messages if message.startswith("Out of step")
    ]
    assert mismatch_messages == [
        "Out of step on 2019-10-02: 1 landed, 1 clean, 0 in silver, 0 in gold"
    ]


def test_valid_log_has_no_dead_letters_to_replay(call, stored):
    assert call("dead-letters ~/log ~/letters") == 0
    assert call("replay ~/letters/table ~/replayed") == 0
    assert stored("replayed") == []


def test_lists_queries_and_writes_query_output(call, stored, data_root, capsys):
    assert call("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    assert call(f"query period_totals {data_root / 'sf0.001'} --output ~/totals") == 0
    assert len(stored("totals")) == 1


def test_usage_error_exits_with_code_two(call):
    with pytest.raises(SystemExit, match="2"):
        call("query no_such_query ~")
