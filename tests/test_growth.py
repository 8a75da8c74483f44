"""New links by earlier links, against SQL."""

from __future__ import annotations

import os

import pytest
from conftest import check_against_sql, data_root, duck_for

from stakescope.plans import growth


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_preferential_attachment(spark, name):
    folder = os.path.join(data_root(), name)
    if not os.path.exists(folder):
        pytest.skip(f"no {name} tables")
    got = growth.preferential_attachment(spark, folder)
    columns = ["n_exposed", "n_new", "attachment_rate"]
    assert check_against_sql(got, duck_for(folder), growth.PREFERENTIAL_ATTACHMENT_SQL, ["ledger", "k"], columns)
