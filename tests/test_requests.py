"""Request decoding and validation, case by case.

Bodies and agents below are made up for the tests; they follow the device
format ``data={"msg":"<base64>"}&uptime=<ms>`` with the agent ``SensorNode/<id>``.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from aerolog.operators import validate
from tests.cases import AGENT, BASE_MESSAGE, b64, body_for, requests_df

T0 = "2024-01-15 12:00:00"

CASES = [
    # name, agent, body, outcome, values or None
    ("base", AGENT, body_for(BASE_MESSAGE), "valid", (101325, 45, 21, Decimal("25.0"), 500, Decimal("0.50"))),
    ("percent-encoded data", AGENT, "data=" + '{"msg":"' + b64(BASE_MESSAGE) + '"}'.replace('"', "%22").replace("{", "%7B"),
     "valid", (101325, 45, 21, Decimal("25.0"), 500, Decimal("0.50"))),
    ("relay prefix", AGENT, body_for("x says: " + BASE_MESSAGE), "valid",
     (101325, 45, 21, Decimal("25.0"), 500, Decimal("0.50"))),
    ("empty body", AGENT, "", "no_form", None),
    ("null body", AGENT, None, "no_form", None),
    ("no data field", AGENT, "uptime=1", "missing_data", None),
    ("empty data", AGENT, "data=", "missing_data", None),
    ("zero data", AGENT, "data=0", "missing_data", None),
    ("json false before agent", None, "data=false", "json_false", None),
    ("null agent", None, body_for(BASE_MESSAGE), "missing_agent", None),
    ("empty agent", "", body_for(BASE_MESSAGE), "missing_agent", None),
    ("zero agent", "0", body_for(BASE_MESSAGE), "missing_agent", None),
    ("foreign agent", "curl/8", body_for(BASE_MESSAGE), "bad_agent", None),
    ("lower-case token", "sensornode/1", body_for(BASE_MESSAGE), "bad_agent", None),
    ("trailing junk", "SensorNode/1a", body_for(BASE_MESSAGE), "bad_agent", None),
    ("digits beyond 64 bits", "SensorNode/99999999999999999999", body_for(BASE_MESSAGE), "bad_agent", None),
    ("broken json", AGENT, "data={oops", "bad_reading", None),
    ("empty json", AGENT, "data={}", "bad_reading", None),
    ("boot greeting", AGENT, body_for("Hello from node 42, booting"), "bad_reading", None),
    ("five fields", AGENT, body_for("101325 hPa; 45%; 21 C; 25.0 IAQ; 500 ppm"), "bad_reading", None),
    ("seven fields", AGENT, body_for(BASE_MESSAGE + "; 7 x"), "bad_reading", None),
    ("trailing semicolon", AGENT, body_for(BASE_MESSAGE + ";"), "bad_reading", None),
    ("negative temperature", AGENT, body_for(BASE_MESSAGE.replace(" 21 °C", " -3 °C")), "bad_reading", None),
    ("fraction in whole field", AGENT, body_for(BASE_MESSAGE.replace(" 21 °C", " 21.7 °C")), "valid",
     (101325, 45, 21, Decimal("25.0"), 500, Decimal("0.50"))),
    ("field with no unit", AGENT, body_for(BASE_MESSAGE.replace("45% (humidity)", "45")), "valid",
     (101325, 4, 21, Decimal("25.0"), 500, Decimal("0.50"))),
    ("proxy prefix", "Proxy/2 SensorNode/42", body_for(BASE_MESSAGE), "valid",
     (101325, 45, 21, Decimal("25.0"), 500, Decimal("0.50"))),
    ("two dots", AGENT, body_for(BASE_MESSAGE.replace("25.0 IAQ", "1.2.3 IAQ")), "bad_reading", None),
    ("stray star in base64", AGENT, 'data={"msg":"' + b64(BASE_MESSAGE)[:8] + "*" + b64(BASE_MESSAGE)[8:] + '"}',
     "bad_reading", None),
    ("data twice, last wins", AGENT, "data=0&" + body_for(BASE_MESSAGE), "valid",
     (101325, 45, 21, Decimal("25.0"), 500, Decimal("0.50"))),
    ("data after uptime", AGENT, "uptime=5&" + body_for(BASE_MESSAGE).split("&")[0], "valid",
     (101325, 45, 21, Decimal("25.0"), 500, Decimal("0.50"))),
    ("bad percent escape", AGENT, "data=%zz", "bad_reading", None),
    ("number msg", AGENT, 'data={"msg":12345678}', "bad_reading", None),
    ("rounding of dotted fields", AGENT, body_for(BASE_MESSAGE.replace("25.0 IAQ", "25.05 IAQ").replace("0.50 VOC", "0.495 VOC")),
     "valid", (101325, 45, 21, Decimal("25.1"), 500, Decimal("0.50"))),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, T0, agent, body) for i, (_, agent, body, _, _) in enumerate(CASES)]
    out = validate.classified_requests(requests_df(spark, rows)).collect()
    return {r.request_id: r for r in out}


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_outcome(classified, index):
    name, agent, body, outcome, values = CASES[index]
    row = classified[index]
    assert row.outcome == outcome
    assert row.status == (None if outcome == "no_form" else 200 if outcome == "valid" else 400)
    if values is not None:
        assert (row.hpa, row.hum, row.temp, row.iaq, row.eco2, row.voc) == values


def test_node_ids(classified):
    assert classified[0].node == 4000000007
    proxy = [i for i, c in enumerate(CASES) if c[0] == "proxy prefix"][0]
    assert classified[proxy].node == 42


def test_leading_zeros_and_negative_temperature_option(spark):
    rows = [(1, T0, "SensorNode/007", body_for(BASE_MESSAGE.replace(" 21 °C", " -3 °C")))]
    strict = validate.classified_requests(requests_df(spark, rows)).first()
    assert strict.node == 7 and strict.outcome == "bad_reading"
    lenient = validate.classified_requests(requests_df(spark, rows), allow_negative_temp=True).first()
    assert lenient.outcome == "valid" and lenient.temp == -3


def test_json_lines_hold_the_same_log(spark, data_dir, scratch):
    from aerolog.sources import read_requests
    log = read_requests(spark, f"{data_dir}/sf0.001")
    log.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch}/requests")
    back = read_requests(spark, scratch, "json")
    assert back.schema == log.schema
    assert back.exceptAll(log).isEmpty() and log.exceptAll(back).isEmpty()
