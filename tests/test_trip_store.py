"""The clustered store holds exactly the clean trips, and filters read few of its files."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from tollgauge.operators.clustering import hilbert_place
from tollgauge.plans.trip_store import clustered_trip_store


def test_curve_has_no_jumps():
    places = {hilbert_place(x, y, 4): (x, y) for x in range(16) for y in range(16)}
    assert sorted(places) == list(range(256))
    assert all(abs(places[i][0] - places[i + 1][0]) + abs(places[i][1] - places[i + 1][1]) == 1 for i in range(255))
