"""Test a deployment configured by a settings file, from landed frames to the dashboard."""

import json
import os
from pathlib import Path

import pytest
from tapemill.plans import dashboard
from tapemill.settings import Settings


def frame(symbol: str, price: float, second: int) -> str:
    """Build a synthetic feed frame with one trade in the first minute of 2026."""
    trade = {"s": symbol, "p": price, "t": 1_767_225_600_000 + 1000 * second, "v": 1}
    return json.dumps({"type": "trade", "data": [trade]})


@pytest.fixture
def settings_file(tmp_path, awkward):
    (tmp_path / "landed").mkdir()
    config = {
        "warehouse": str(tmp_path / "warehouse"),
        "inputs": awkward.path,
        "frame_lines": str(tmp_path / "landed"),
        "symbols": ["NEW"],
        "tick_log": True,
    }
    (tmp_path / "settings.json").write_text(json.dumps(config))
    return str(tmp_path / "settings.json")


def test_example_settings_load_and_repr_hides_password():
    settings = Settings.load(
        str(Path(__file__).parent.parent / "settings.example.json")
    )
    assert settings.kafka.topic == "trades"
    assert settings.database.password not in repr(settings)


@pytest.mark.parametrize("mistake", [{"stritc": True}, {"bar_order": "price"}])
def test_invalid_settings_are_rejected(tmp_path, mistake):
    (tmp_path / "settings.json").write_text(
        json.dumps({"warehouse": "anywhere"} | mistake)
    )
    with pytest.raises((TypeError, ValueError), match=next(iter(mistake))):
        Settings.load(str(tmp_path / "settings.json"))
