"""Encoded candidates are reported only if they are structurally valid. All credentials here are fake test data."""

import base64
import json
import random
import textwrap
from urllib.parse import quote

import pytest

from rostrum.llm.secret_scan import find_secrets, redact_secrets
from rostrum.sources.small import create_small_table


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def noise(count: int) -> bytes:
    return random.Random(count).randbytes(count)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes) -> str:
    return "\n".join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def encode_nested_base64(text: str, layers: int) -> str:
    return encode_nested_base64(b64(text.encode()), layers - 1) if layers else text


def token(header: object, signature: bytes) -> str:
    parts = [json.dumps(header).encode(), b'{"sub": "nobody"}', signature]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


RSA_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, noise(size)) for size in (128, 3, 127, 64, 65, 63, 62, 61)),
)
RSA_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(5)
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(noise(51), noise(136))
)

CASES = {
    "rsa": (encode_pem(RSA_KEY), ["rsa_key"]),
    "escaped in json": (
        json.dumps(
            {
                "key": encode_pem(
                    encode_der(
                        0x30,
                        encode_der(2, b"\0"),
                        RSA_ALGORITHM_ID,
                        encode_der(4, RSA_KEY),
                    )
                )
            }
        ),
        ["pkcs8_key"],
    ),
    "hex": (
        encode_der(0x30, encode_der(2, b"\1"), encode_der(4, noise(32))).hex().upper(),
        ["ec_key"],
    ),
    "encrypted": (
        encode_pem(encode_der(0x30, PBES2_ALGORITHM_ID, encode_der(4, noise(96)))),
        ["encrypted_key"],
    ),
    "openssh": (encode_pem(OPENSSH_KEY), ["openssh_key"]),
    "before prose": (f"{b64(RSA_KEY).rstrip('=')}\nand so on", ["rsa_key"]),
    "encoded twice": (b64(encode_pem(RSA_KEY).encode()), ["wrapped_secret"]),
    "five layers": (encode_nested_base64("password=hunter22", 5), ["wrapped_secret"]),
    "twelve layers": (
        encode_nested_base64("password=hunter22", 12),
        ["wrapped_secret"],
    ),
    "narrow text": (
        "\n".join(textwrap.wrap(b64(b"the host has password=hunter22 now"), 10)),
        ["wrapped_secret"],
    ),
    "escaped twice": (
        "\\" * 200_000 + json.dumps(json.dumps(encode_pem(RSA_KEY))),
        ["rsa_key"],
    ),
    "in a url": (
        f"https://example.org/?key={quote(encode_pem(RSA_KEY), safe='')}&next=1",
        ["rsa_key"],
    ),
    "openssh in a diff": (
        textwrap.indent(encode_pem(OPENSSH_KEY), "+"),
        ["openssh_key"],
    ),
    "openings without end": (encode_pem(b"").replace("\n", f"\n{'MA' * 200_000}!"), []),
    "two keys": (
        encode_pem(RSA_KEY) + encode_pem(OPENSSH_KEY),
        ["rsa_key", "openssh_key"],
    ),
    "short key id": (f"id {b64(b'AKIA' + b'Q' * 16)} here", ["wrapped_secret"]),
    "short password": (b64(b"password=hunter22"), ["wrapped_secret"]),
    "shortest, unpadded": (b64(b"token=abcdefgh").rstrip("="), ["wrapped_secret"]),
    "shortest in hex": (b"token=abcdefgh".hex(), ["wrapped_secret"]),
    "short lines in json": (
        json.dumps("\n".join([b64(b"token=abcdefghi")] * 2)),
        ["wrapped_secret"] * 2,
    ),
    "after a long word": (
        "\n".join(["the_key_of_the_test_host", *textwrap.wrap(b64(RSA_KEY), 64)]),
        ["rsa_key"],
    ),
    "short and harmless": (
        f"{b64(b'password=1234567')} {b64(noise(18))} internationalisation",
        [],
    ),
    "token": (f"Bearer {token({'alg': 'HS256'}, noise(32))}.", ["signed_token"]),
    "login": (f"Authorization: Basic {b64(b'nobody:not-a-password')}", ["basic_auth"]),
    "tie": ("x secret=" + "ab" * 16 + " AKIA" + "Q" * 12, ["assign", "hex", "access"]),
    "cut short": (encode_pem(RSA_KEY[:-3]), []),
    "inner length wrong": (encode_pem(RSA_KEY[:5] + b"\2" + RSA_KEY[6:]), []),
    "openssh cut short": (encode_pem(OPENSSH_KEY[:-3]), []),
    "public key": (
        encode_pem(encode_der(0x30, RSA_ALGORITHM_ID, encode_der(3, noise(140)))),
        [],
    ),
    "noise": (b64(noise(600)), []),
    "signature too short": (token({"alg": "HS256"}, noise(31)), []),
    "no algorithm": (token({"typ": "JWT", "alg": ["HS256"]}, noise(32)), []),
    "prose": (
        "Basic information, toKen=abcdefghij, password=1234567, AKIA" + "Q" * 11,
        [],
    ),
}

CERTIFICATE = encode_der(
    0x30,
    encode_der(0x30, encode_der(2, b"\1"), RSA_ALGORITHM_ID, encode_der(4, noise(300))),
    RSA_ALGORITHM_ID,
    encode_der(3, noise(129)),
)
BEGIN = "-----BEGIN RSA PRIVATE KEY-----"
END = "-----END RSA PRIVATE KEY-----"

# Formats in which a key's base64 lines can be embedded in a document.
PEM_LAYOUTS = {
    "spaces": lambda lines: " ".join([BEGIN, *lines, END]),
    "one line": lambda lines: "".join([BEGIN, *lines, END]),
    "shell comment": lambda lines: "\n# ".join([BEGIN, *lines, END]),
    "slashes": lambda lines: "\r\n  // ".join([BEGIN, *lines, END]),
    "string literals": lambda lines: "\n".join(
        f'    "{line}\\n"' for line in [BEGIN, *lines, END]
    ),
    "byte literals": lambda lines: "\n".join(f"    b'{line}'," for line in lines),
    "added strings": lambda lines: " +\n".join(f'"{line}"' for line in lines),
    "html": lambda lines: "<br />".join([BEGIN, *lines, END]),
    "added in a diff": lambda lines: "\n".join(
        f"+{line}" for line in [BEGIN, *lines, END]
    ),
    "removed in a diff": lambda lines: "\n".join(
        f"-{line}" for line in [BEGIN, *lines, END]
    ),
    "listing": lambda lines: "\n".join(
        f"{i:3} {line}" for i, line in enumerate([BEGIN, *lines, END], 95)
    ),
    "log": lambda lines: "\n".join(
        f"09:{i:02} [MAIN] → {line}" for i, line in enumerate([BEGIN, *lines, END])
    ),
    "dotted strings": lambda lines: " . ".join(
        f"'{line}' . PHP_EOL" for line in [BEGIN, *lines, END]
    ),
    "paragraphs": lambda lines: "".join(
        f"<p>{line}</p>" for line in [BEGIN, *lines, END]
    ),
    "entities": lambda lines: "&#10;".join([BEGIN, *lines, END]),
    "after a hash": lambda lines: "\n".join(
        [noise(20).hex().upper(), *lines, "and some more words"]
    ),
}


@pytest.fixture(scope="module")
def found(spark):
    docs = create_small_table(
        spark,
        [(name, text) for name, (text, _) in CASES.items()],
        "name string, text string",
    )
    return {row.name: row.secrets for row in find_secrets(docs).collect()}


@pytest.mark.parametrize("name", CASES)
def test_reports_only_well_formed_secrets(found, name):
    assert [secret.kind for secret in found[name]] == CASES[name][1]


@pytest.mark.parametrize("layout", PEM_LAYOUTS)
def test_detects_private_keys_and_ignores_public_data_in_every_layout(spark, layout):
    bodies = {
        "rsa_key": RSA_KEY,
        "openssh_key": OPENSSH_KEY,
        "": encode_der(0x30, RSA_ALGORITHM_ID, encode_der(3, noise(140))),
        None: CERTIFICATE,
    }
    widths = (9, 32, 40, 64, 70)
    wrapped = [
        (kind, textwrap.wrap(b64(body), width))
        for kind, body in bodies.items()
        for width in widths
    ]
    texts = [PEM_LAYOUTS[layout](lines) for _, lines in wrapped]
    rows = sorted(
        find_secrets(
            create_small_table(spark, enumerate(texts), "doc_id int, text string")
        ).collect()
    )
    for (kind, lines), row in zip(wrapped, rows, strict=True):
        assert [secret.kind for secret in row.secrets] == ([kind] if kind else [])
        assert all(
            line.rstrip("=") in row.text[start:end]
            for _, start, end in row.secrets
            for line in lines
        )


def test_redacts_each_span_once(spark):
    texts = [f"😀 token: {'ab' * 20} é", encode_pem(RSA_KEY), "harmless", None]
    docs = create_small_table(spark, enumerate(texts), "doc_id int, text string")
    assert [row.text for row in sorted(redact_secrets(docs).collect())] == [
        "😀 [SECRET] é",
        "-----BEGIN PRIVATE KEY-----\n[SECRET]\n-----END PRIVATE KEY-----",
        "harmless",
        None,
    ]
