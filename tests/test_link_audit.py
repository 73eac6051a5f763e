"""The audit of digital-object links, over constructed records."""

from __future__ import annotations

from archivum.operators.linking import audit_digital_object_links

REGISTRY = "identifier string, identifiers struct<archivesspace_archival_object: string, archivesspace_digital_objects: array<string>>"
CATALOG = "uri string, instances array<struct<digital_object: struct<ref: string>>>"


def test_states_of_links(spark):
    current = spark.createDataFrame([
        ("p1", ("/c/1", ["/d/1", "/d/1", None])), ("p2", ("/c/2", ["/d/2"])), ("p3", ("/c/3", ["/d/3", "/d/4"])),
        ("p4", ("/c/4", ["/d/4"])), ("p5", None), ("p6", (None, ["/d/6"]))], REGISTRY)

    def holding(*refs):
        return [((ref,),) for ref in refs]

    components = spark.createDataFrame([
        ("/c/1", holding("/d/1", "/d/1")), ("/c/1", holding("/d/1")), ("/c/9", holding("/d/3")), ("/c/3", holding("/d/4")),
        ("/c/5", holding("/d/5", None)), ("/c/6", holding("/d/6")), ("/c/7", None)], CATALOG)
    found = {r[0]: tuple(r)[1:] for r in audit_digital_object_links(current, components).collect()}
    assert found == {
        "/d/1": ("linked", 1, 1, "p1", "/c/1"), "/d/2": ("unattached", 1, 0, "p2", None), "/d/3": ("conflict", 1, 1, "p3", "/c/9"),
        "/d/4": ("conflict", 2, 1, None, "/c/3"), "/d/5": ("unrecorded", 0, 1, None, "/c/5"), "/d/6": ("conflict", 1, 1, "p6", "/c/6")}
