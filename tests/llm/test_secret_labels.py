"""The secret scan with labels that lack a class. All keys here are invented."""

import pytest

from cadenza.llm.secret_scan import fit_secrets, scan_secrets

TEXT = 'password="correcthorse1" then commit 0a1b2c3d4e5f60718293'


@pytest.mark.parametrize(("labels", "found"), [([], 0), ([0, 0, None], 0), ([1, None], 2)])
def test_labels_without_both_classes(spark, labels, found):
    findings = spark.createDataFrame([(None, "s3cr3tKey00", "key = ", "", x) for x in labels], "path string, candidate string, before string, after string, is_secret int")
    docs = spark.createDataFrame([(1, TEXT), (2, None)], "doc_id long, text string")
    assert scan_secrets(docs, fit_secrets(findings)).count() == found
