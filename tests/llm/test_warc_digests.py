import base64
import hashlib

import pytest

from rowmint.llm.warc_records import has_digest_mismatch


@pytest.mark.parametrize(
    "encode", [base64.b16encode, base64.b32encode, base64.b64encode]
)
@pytest.mark.parametrize("label", ["md5", "sha1", "SHA-256", "sha512"])
def test_verifies_digest_for_common_algorithms_and_encodings(label, encode):
    declared = f"{label}:{encode(hashlib.new(label.lower().replace('-', ''), b'text').digest()).decode()}"
    for variant in (declared, declared.rstrip("=")):
        assert not has_digest_mismatch(b"text", variant)
        assert has_digest_mismatch(b"test", variant)


@pytest.mark.parametrize(
    "declared", [None, "", "crc32:0", f"sha1:{hashlib.sha1(b'text').hexdigest()}"]
)
def test_missing_unsupported_or_lowercase_digest_is_not_a_mismatch(declared):
    assert not has_digest_mismatch(b"text", declared)
