import json
import math
import random
from itertools import product

import pytest
from hourmesh.config import Region
from hourmesh.geo.mesh import build_full_mesh
from hourmesh.sources import geojson
from tests.builders import (
    make_box,
    loads,
    values,
)

POINTS_SCHEMA = "lon double, lat double"
CENTROIDS_SCHEMA = "lon double, lat double, pincode string"


@pytest.mark.parametrize(("step", "size"), [(1.0, 960), (0.5, 3780), (0.1, 311 * 296)])
def test_mesh_includes_endpoints_aligned_with_step(spark, step, size):
    assert build_full_mesh(spark, Region(resolution_deg=step)).count() == size


def test_read_areas_preserves_geojson_feature_values(spark, tmp_path):
    name = 'Ślesia, "Upper"'
    shell = make_box(0.1, 1 / 3, math.pi, 2)
    coordinates = [[[[vertex["lon"], vertex["lat"]] for vertex in shell]]]
    feature = {
        "properties": {"area_id": 7, "NAME_1": name, "NAME_2": None},
        "geometry": {"type": "MultiPolygon", "coordinates": coordinates},
    }
    (tmp_path / "areas.jsonl").write_text(json.dumps(feature))
    areas_df = geojson.read_areas(spark, str(tmp_path / "areas.jsonl"))
    assert values(areas_df) == [(7, name, None, [[shell]])]
