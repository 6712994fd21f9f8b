import json
from pathlib import Path
from uuid import uuid4

import pytest

from tests.builders import api_cart, api_user, page, write_parquet_file
from tillhouse.cli import main
from tillhouse.config import Config, ConfigError
from tillhouse.entities import ENTITIES


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Yield a CLI runner that uses two file-backed endpoints and returns the exit code and stdout."""
    (tmp_path / "users.json").write_text(json.dumps({"users": [api_user(1)]}))
    (tmp_path / "carts.json").write_text(
        json.dumps({"carts": [api_cart(4, 1, (10, 2, 30), (11, 1, 10))]})
    )
    config_path = tmp_path / "shop.toml"
    config_path.write_text(f"""
        warehouse_folder = "{tmp_path}/warehouse"
        landing_folder = "{tmp_path}/landing"
        database = "shop_{uuid4().hex}"
        options = {{ revenue = "line", incremental_reports = true }}
        fetch_tasks = 2
        endpoints = [
            {{ entity = "users", url = "{tmp_path.as_uri()}/users.json" }},
            {{ entity = "carts", url = "{tmp_path.as_uri()}/carts.json" }},
        ]
        """)
    yield lambda *args: (
        main(["--config", str(config_path), *args]),
        capsys.readouterr().out,
    )
    spark.catalog.setCurrentDatabase("default")


def test_warehouse_commands_end_to_end(command, tmp_path):
    assert "staging_carts" in command("setup")[1]
    assert command("run", "--run-time", "2025-03-01T02:00+02:00")[0] == 0
    assert (tmp_path / "landing/raw_carts/baseline_20250301_000000.json").is_dir()
    assert "70.0" in command("sql", "SELECT total_spent FROM user_summary")[1]

    write_parquet_file(
        tmp_path / "recording",
        "api_responses",
        [page("users", 1, [api_user(77)]), page("carts", 1, "", 503)],
    )
    exit_code, output = command("run", "--recording", str(tmp_path / "recording"))
    assert exit_code == 1 and "HTTP status 503" in output
    assert command("compact")[0] == 0
    assert "|users    |77 " in command("status")[1]
    assert "|user_summary    |2        |70.0 " in command("refresh")[1]
    assert "/warehouse/user_summary/" in command("superseded")[1]


def test_stream_command_loads_landed_snapshots(command, tmp_path):
    assert (
        command("land", "--run-time", "2025-03-01T00:00")[0]
        == command("stream")[0]
        == 0
    )
    (tmp_path / "carts.json").write_text(
        json.dumps({"carts": [api_cart(cart_id, 1, (12, 1, 5)) for cart_id in (3, 4)]})
    )
    assert (
        command("land", "--run-time", "2025-03-01T06:00")[0]
        == command("stream")[0]
        == 0
    )
    query = "SELECT sort_array(collect_list((cart_id, product_id, hour(load_timestamp)))) FROM carts_table"
    assert "[{3, 12, 6}, {4, 10, 0}, {4, 11, 0}]" in command("sql", query)[1]


def test_example_config_is_valid():
    config = Config.read(Path(__file__).parents[1] / "examples" / "shop.toml")
    assert tuple(endpoint.entity for endpoint in config.endpoints) == ENTITIES


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [
        ('colour = "red"', "colour"),
        ('options.revenue = "net"', "net"),
        (
            'options.required.users = ["nickname"]',
            "users_table has no loaded column nickname",
        ),
        (
            'endpoints = [{ entity = "orders", url = "https://shop.invalid" }]',
            "unknown entity 'orders'",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, extra, complaint):
    (tmp_path / "shop.toml").write_text(
        f'warehouse_folder = "w"\nlanding_folder = "l"\n{extra}'
    )
    with pytest.raises(ConfigError, match=complaint):
        Config.read(tmp_path / "shop.toml")


def test_stream_command_quarantines_malformed_pages(command, tmp_path):
    # Synthetic malformed page with a non-numeric age.
    (tmp_path / "users.json").write_text(
        json.dumps({"users": [api_user(1), api_user(2, age="old")]})
    )
    assert command("land")[0] == command("stream")[0] == 0
    assert (
        '"age": "old"' in command("sql", "SELECT body FROM stream_unfit_pages_users")[1]
    )
