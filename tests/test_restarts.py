"""Jobs that stop after any of their writes end, when started again, as if they had not stopped.

All people and addresses here are made up.
"""

import shutil

import pytest

from strata.plans import jobs as J
from strata.plans import versions
from strata.sources.layers import workspace
from strata.sources.sheets import Sheets

from helpers import rows


class Stopped(Exception):
    pass


def stop_after(monkeypatch, n):
    """Let the job do ``n`` writes and stop in the next one, which leaves an overwritten folder empty."""
    left = [n]

    def stopping(write, overwrites):
        def run(*args):
            if not left[0]:
                if overwrites:
                    shutil.rmtree(args[1].removeprefix("file:"), ignore_errors=True)
                raise Stopped
            left[0] -= 1
            return write(*args)

        return run

    monkeypatch.setattr(J, "append_partitioned", stopping(J.append_partitioned, False))
    monkeypatch.setattr(versions, "append_partitioned", stopping(versions.append_partitioned, False))
    monkeypatch.setattr(J, "finish", stopping(J.finish, False))
    monkeypatch.setattr(J, "write_partitioned_table", stopping(J.write_partitioned_table, True))


def state(spark, layout):
    found = {f"raw {e}": rows(J.read_raw(spark, layout, e).collect()) for e in J.STAGE_KEYS}
    found |= {f"rejects {e}": rows(J.read_rejects(spark, layout, e).collect()) for e in J.STAGE_KEYS}
    return found | {f"stage {e}": rows(J.stage_table(spark, layout, e).read().collect()) for e in J.STAGE_KEYS}


def check_stops(spark, prepared, job, step=1):
    """Run ``job`` whole, then stopped after some numbers of writes and started again; return the first number that it doesn't reach."""

    def copy():
        layout = J.Layout(workspace(spark, "test"))
        if prepared:
            shutil.copytree(prepared.root.removeprefix("file:"), layout.root.removeprefix("file:"))
        return layout

    layout = copy()
    result = rows(job(layout).collect())
    expected, stops = state(spark, layout), 0
    while True:
        layout = copy()
        with pytest.MonkeyPatch.context() as patch:
            stop_after(patch, stops)
            try:
                job(layout)
                break
            except Stopped:
                pass
        assert rows(job(layout).collect()) == result
        assert state(spark, layout) == expected
        stops += step
    return stops


def test_full_load(spark, folder):
    assert check_stops(spark, None, lambda layout: J.full_load(spark, Sheets.read(spark, folder), layout), step=3) == 12


def test_second_chances(spark, folder):
    loaded = J.Layout(workspace(spark, "test"))
    J.full_load(spark, Sheets.read(spark, folder), loaded)
    assert check_stops(spark, loaded, lambda layout: J.replay_late_addresses(spark, layout)) == 7
    assert check_stops(spark, loaded, lambda layout: J.repair_rejected_customers(spark, layout)) == 3


def test_a_load_stages_customers_that_were_repaired_after_a_stop(spark, folder):
    sheets, layout = Sheets.read(spark, folder), J.Layout(workspace(spark, "test"))
    J.ingest(spark, sheets, layout)
    repaired = {int(r.id_cliente) for r in J.repair_rejected_customers(spark, layout).collect()}
    J.full_load(spark, sheets, layout)
    staged = {r.id_cliente for r in J.stage_table(spark, layout, "clientes").read().collect()}
    assert repaired == {4} and staged == {1, 2, 3, 4}
