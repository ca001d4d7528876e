"""Tests for command-line argument parsing."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from tickerloom import cli
from tickerloom.config import (
    FitSettings,
    Lexicon,
    RunInputs,
    RunSettings,
    StreamSettings,
)
from tickerloom.plans.daily import BRIEFING_SETTINGS


def parse_job_arguments(command):
    argv = f"{command} --data-dir in --output-dir out".split()
    return cli.build_job_kwargs(cli.build_parser().parse_args(argv))


def test_train_and_score_defaults_to_full_training_rounds():
    command = "train_and_score --train --json --top 9 --years 3 --run-at 2025-01-02T18:00-05:00"
    assert parse_job_arguments(command) == {
        "output_dir": "out",
        "settings": RunSettings(datetime(2025, 1, 2, 23), years=3, picks_per_side=9),
        "fit": FitSettings(rounds=400),
        "force_training": True,
        "json_report": True,
        "inputs": RunInputs(),
    }


def test_parses_keyword_horizon_and_input_options():
    job_kwargs = parse_job_arguments(
        "daily_briefing --positive Soar,rally --horizon 3 --bars store"
    )
    lexicon = Lexicon(("soar", "rally"), BRIEFING_SETTINGS.lexicon.negative)
    assert job_kwargs["settings"] == RunSettings(
        picks_per_side=10, horizon=3, lexicon=lexicon
    )
    assert job_kwargs["inputs"] == RunInputs(bars_dir="store")


def test_job_receives_only_its_own_options():
    assert parse_job_arguments("next_earnings") == {}
    assert parse_job_arguments("stream_bar_store --poll-seconds 5")[
        "pace"
    ] == StreamSettings(None, 5)
    job_kwargs = parse_job_arguments("catch_up_missed_runs --first-date 2024-06-03")
    assert (job_kwargs["first_date"], job_kwargs["last_date"]) == (
        date(2024, 6, 3),
        None,
    )
