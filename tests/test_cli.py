"""The command line lists every runnable output with its description."""

from __future__ import annotations

import os
import subprocess
import sys

from strata.__main__ import outputs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_output_is_described():
    assert len(outputs()) >= 80
    assert all((fn.__doc__ or "").strip() for fn in outputs().values())


def test_list_command():
    done = subprocess.run([sys.executable, "-m", "strata", "list"], cwd=ROOT, capture_output=True, text=True,
                          timeout=120, check=True)
    lines = [line for line in done.stdout.splitlines() if line.strip()]
    assert any(line.startswith("silver_movies ") for line in lines)
    assert len(lines) == len(outputs())


def test_windows_move_with_the_date(spark, small):
    from datetime import date

    from strata.__main__ import run_output
    early, late = (run_output(spark, "anchor_date", small, as_of).first() for as_of in (date(2015, 6, 1), date(2020, 6, 1)))
    assert early[0] <= date(2015, 6, 1) < late[0] <= date(2020, 6, 1)
