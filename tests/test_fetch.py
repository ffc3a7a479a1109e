"""Requesting weather, with recorded or made-up responses in place of the service."""

import pytest
from pvforecast.operators.weather import ingest_rows
from pvforecast.sources.weather_api import request_url


def test_access_key_is_only_in_the_address():
    # "secret" is a made-up key
    assert request_url("https://service", "1,2/a/b?unitGroup=metric", "secret") == (
        "https://service/1,2/a/b?unitGroup=metric&key=secret&contentType=json")
