from quarry.llm import pii


def test_addresses_with_very_long_parts():
    """Made-up addresses: leading zeros don't count, and thousands of digits are no part of one."""
    assert pii.written_spans(pii.patterns("0" * 5000 + "1.2.3.4")) == "ip:0:5007"
    assert pii.patterns("9" * 5000 + ".1.2.3") == [] == pii.patterns("1.2.3.256")
    assert pii.written_spans(pii.patterns("at 10.0.0.000")) == "ip:3:13"
