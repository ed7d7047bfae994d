"""Tests that missing input is never treated as empty input."""

from dataclasses import replace

import pytest

from tests.builders import command, ids, make_api_item
from tests.compare import bag
from tierline.plans import layers
from tierline.sources.tables import MissingTableError, Table

PURCHASE_ITEMS = [
    make_api_item(event_id, event_type="purchase", value=1.5) for event_id in "abc"
]


def test_empty_layer_is_not_treated_as_missing(lake):
    with pytest.raises(MissingTableError):
        lake.silver.read()
    assert layers.gold_job(lake.create()).rows == lake.silver.read().count() == 0
