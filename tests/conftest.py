"""Shared fixtures: a Spark session and a small set of raw tables used by all tests."""

import shutil

import pytest

from sleetmart.loads.commands import MartLoad
from sleetmart.sources.tables import Sources
from sleetmart.storage.store import MartStore
from tests.odd_rows import write_with_edge_case_rows
from tests.support import data_folder, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def raw(tmp_path_factory):
    """Return a folder containing the smallest dataset plus handwritten edge-case rows."""
    return write_with_edge_case_rows(
        data_folder("sf0.001"), tmp_path_factory.mktemp("raw")
    )


@pytest.fixture(scope="session")
def sources(spark, raw):
    return Sources(spark, raw)


@pytest.fixture(scope="session")
def loaded(spark, sources, tmp_path_factory):
    """Return a shared mart loaded from ``raw``. Tests must treat it as read-only."""
    store = MartStore(spark, str(tmp_path_factory.mktemp("mart")))
    MartLoad(sources, store).run_all()
    return store


@pytest.fixture
def copy(spark, loaded, tmp_path):
    """Return a per-test copy of the loaded mart that is safe to modify."""
    shutil.copytree(loaded.root.path, tmp_path / "mart")
    store = MartStore(spark, str(tmp_path / "mart"))
    store.warehouse.create()
    return store
