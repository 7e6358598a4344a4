import pytest

from fleetledger.catalog import jobs
from fleetledger.parameters import parse_named
from fleetledger.plans.reporting.exports import multi_environment_developers
from fleetledger.sources.outputs import resolve_current_version


def test_parameters_are_cast_to_signature_types():
    assert parse_named(jobs()["deployment_history"], {"max_depth": " 12"}) == {
        "max_depth": 12
    }
    assert parse_named(
        jobs()["sample_inventory"], {"fraction": ".5", "seed": "-1"}
    ) == {"fraction": 0.5, "seed": -1}


def test_list_and_map_parameters_are_parsed_from_json():
    assert parse_named(jobs()["run_report"], {"parameters": '["a,b", 2]'}) == {
        "parameters": ["a,b", "2"]
    }
    assert parse_named(jobs()["seed_inventory"], {"attempts": '{"nodes": 5}'}) == {
        "attempts": {"nodes": 5}
    }
    parsed = parse_named(
        jobs()["domain_violations"], {"allowed": '{"nodes.state": ["Up"]}'}
    )
    assert parsed == {"allowed": {("nodes", "state"): ["Up"]}}
