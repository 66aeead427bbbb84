"""Test database extraction and publishing using an embedded, in-memory database.

All URLs, usernames and passwords are dummy test values.
"""

from dataclasses import replace

import pytest
from payops.settings import DatabaseSettings
from tests.compare import values
from tests.tables import invoice

SETTINGS = """
[databases.orders]
url = "jdbc:postgresql://orders.example/payments"
connections = 3
options = { user = "reader", password = "${ORDERS_PASSWORD}", queryTimeout = 600 }
tables = { invoice = "sales.invoice" }
"""


def test_settings_load_passwords_from_env_and_omit_them_from_repr(
    tmp_path, monkeypatch
):
    config_path = tmp_path / "databases.toml"
    config_path.write_text(SETTINGS)
    with pytest.raises(ValueError, match="ORDERS_PASSWORD"):
        DatabaseSettings.load(config_path)
    monkeypatch.setenv("ORDERS_PASSWORD", "made-up")
    settings = DatabaseSettings.load(config_path)
    orders_db, table_name = settings.locations["invoice"]
    assert (orders_db.connections, table_name) == (3, "sales.invoice")
    assert orders_db.options["password"] == "made-up"
    assert "made-up" not in repr(settings)
