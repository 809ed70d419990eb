from pathlib import Path
from urllib.parse import urlparse

import pytest

from orelake.scratch import materialize, scratch_scope, shared_root
from orelake.session import preferring, map_concurrently, run_concurrently
from orelake.sources.table import Table
from tests.comparing import collect_sorted_rows


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = get_input_folder(materialize(spark.range(1)))
    with scratch_scope():
        (scoped_folder,) = run_concurrently(
            spark, lambda: get_input_folder(materialize(spark.range(1)))
        )
        assert scoped_folder.parent == Path(urlparse(shared_root(spark)).path)
    assert unscoped_folder.exists()
    assert not scoped_folder.exists()


def test_config_defaults_respect_user_settings_and_last_until_outer_context_exits(
    spark, setting
):
    setting("spark.orelake.chosen", "theirs")
    defaults = {"spark.orelake.chosen": "ours", "spark.orelake.open": "ours"}
    with preferring(spark, defaults):
        with preferring(spark, defaults):
            pass
        assert [spark.conf.get(key) for key in defaults] == ["theirs", "ours"]
    assert [spark.conf.get(key, None) for key in defaults] == ["theirs", None]


def test_concurrent_appends_finish_before_error_is_raised(spark, tmp_path):
    table = Table(spark, str(tmp_path), {"id": "bigint"})
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda n: table.append(spark.range(6 // n, 7, 9)), [0, 1, 2, 3]
        )
    assert collect_sorted_rows(table.read()) == [(2,), (3,), (6,)]
