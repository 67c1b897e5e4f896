from __future__ import annotations

import hashlib
import json
from datetime import datetime

import pytest

from netlens.operators import ids
from tests.conftest import lines_frame

# Made-up IDS events for the test: documentation addresses, invented names.
SAMPLES = [
    '{"timestamp":"2024-01-05T07:54:19.123456-0600","flow_id":11,"in_iface":"eth0","event_type":"alert",'
    '"vlan":7,"src_ip":"10.1.0.4","src_port":50100,"dest_ip":"198.51.100.9","dest_port":443,"ip_v":4,'
    '"proto":"TCP","app_proto":"tls","pkt_src":"wire/pcap","alert":{"signature":"Example beacon","severity":1}}',
    '{"timestamp":"2024-01-05T07:54:20.000000-0600","flow_id":12,"event_type":"dns","vlan":[7,8],'
    '"src_ip":"10.1.0.4","dest_ip":"10.1.0.1","dest_port":53,"proto":"UDP","app_proto":"dns","dns":{"type":'
    '"request","tx_id":0,"id":41,"flags":"100","rcode":"NOERROR","opcode":0,"queries":[{"rrname":"a.example",'
    '"rrtype":"A"},{"rrname":"b.example","rrtype":"AAAA"}]}}',
    '{"timestamp":"2024-01-05T07:55:00.000000-0600","flow_id":11,"event_type":"flow","src_ip":"10.1.0.4",'
    '"dest_ip":"198.51.100.9","proto":"TCP","app_proto":"tls","flow":{"pkts_toserver":6,"pkts_toclient":9,'
    '"bytes_toserver":900,"bytes_toclient":7100,"start":"2024-01-05T07:54:18.000000-0600","end":'
    '"2024-01-05T07:54:48.000000-0600","age":30,"state":"closed","reason":"timeout","alerted":true,"tx_cnt":1}}',
]
ODD = [
    '{"timestamp":"2024-01-05T07:54:19.1-0600","event_type":"dns","dns":{"type":"answer","queries":[]}',
    "",
    "   ",
    "[1]",
    "null",
    "42",
    '{"event_type":"dns","dns":null,"vlan":"eth"}',
    '{"event_type":"dns","vlan":[1,"x"],"src_port":"80"}',
    '{"event_type":"dns","dns":{"type":"answer","queries":[]}}',
    '{"event_type": "dns", "dns": {"type": "answer"}}',
    '{"event_type":"flow","flow":{"bytes_toserver":5}} trailing',
    '{"event_type":"dns","dns":{"type":"answer"}}',
    ' {"event_type":"dns","dns":{"type":"answer"}} ',
]


def test_samples(spark):
    frame = lines_frame(spark, [("e.json", i + 1, x) for i, x in enumerate(SAMPLES)])
    events = {r.event_type: r for r in ids.ids_events(frame).collect()}
    assert events["alert"].vlan == [7] and events["dns"].vlan == [7, 8]
    assert events["alert"].timestamp == datetime(2024, 1, 5, 13, 54, 19, 123456)
    assert events["alert"].event_hash == hashlib.sha1(SAMPLES[0].encode()).hexdigest()
    assert (events["alert"].alert_signature, events["alert"].alert_severity) == ("Example beacon", 1)
    dns = ids.ids_dns(frame).collect()
    assert [(r.rrname, r.rrtype, r.dns_type) for r in dns] == [("a.example", "A", "request")]
    assert json.loads(dns[0].queries) == [{"rrname": "a.example", "rrtype": "A"},
                                          {"rrname": "b.example", "rrtype": "AAAA"}]
    flows = ids.ids_flows(frame).collect()
    assert [(r.bytes_toserver, r.alerted, r.start) for r in flows] == [(900, True, datetime(2024, 1, 5, 13, 54, 18))]


def test_joined_objects_and_times_without_offset(spark):
    # Lines made up for the test.
    good = '{"timestamp":"2024-03-04T10:00:00.000001+0000","event_type":"dns","note":"a } b"}'
    lines = lines_frame(spark, [("a", 1, good), ("a", 2, good + good), ("a", 3, good + " junk}"),
                                ("a", 4, '{"timestamp":"2024","event_type":"dns"}')])
    assert [r.is_object for r in ids.parsed(lines).orderBy("line_no").collect()] == [True, False, False, True]
    assert [r.timestamp is None for r in ids.decoded(lines).orderBy("line_no").collect()] == [False, True]


def test_text_fields_of_another_type_are_null(spark):
    # Lines made up for the test.
    odd = ('{"event_type":"flow","src_ip":123,"dest_ip":"10.0.0.1","proto":{"a":1},"app_proto":null,'
           '"flow":{"state":5,"reason":"timeout","age":3}}')
    dns = '{"event_type":"dns","src_ip":"10.0.0.2","dns":{"type":"answer","rcode":true,"flags": [1],"id":7}}'
    lines = lines_frame(spark, [("a", 1, odd), ("a", 2, dns)])
    events = {r.event_type: r for r in ids.ids_events(lines).collect()}
    assert (events["flow"].src_ip, events["flow"].dest_ip, events["flow"].proto) == (None, "10.0.0.1", None)
    [flow], [answer] = ids.ids_flows(lines).collect(), ids.ids_dns(lines).collect()
    assert (flow.state, flow.reason, flow.age) == (None, "timeout", 3)
    assert (answer.dns_type, answer.rcode, answer["flags"], answer.id, answer.src_ip) == ("answer", None, None, 7, "10.0.0.2")
