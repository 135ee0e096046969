"""Structural detection of private keys and signed tokens."""

import base64
import json
from collections.abc import Callable

# Tags of the Distinguished Encoding Rules (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30

# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if it is malformed."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def parse_declared_lengths(read: Callable[[int, int], bytes]) -> list[int]:
    """Return a key's possible byte lengths according to its header, using ``read(offset, count)`` to fetch bytes."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(read(offset, 4))
        return offset

    header = read(0, len(_OPENSSH_MAGIC))
    if header == _OPENSSH_MAGIC:
        # Layout: cipher name, KDF name, KDF options, key count (must be 1), public key, private key. An
        # authenticated cipher appends a 16-byte tag.
        offset = skip_strings(len(header), 3)
        end = skip_strings(offset + 4, 2)
        return [end, end + 16] if read(offset, 4) == b"\0\0\0\1" else []
    if not header.startswith(bytes([_SEQUENCE])):
        return []
    length_octets = max(header[1] - 0x80, 0)
    return [
        2
        + length_octets
        + (
            int.from_bytes(header[2 : 2 + length_octets])
            if length_octets
            else header[1]
        )
    ]


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format of a private key, or None for anything else, including public keys and certificates."""
    if data.startswith(_OPENSSH_MAGIC):
        return (
            "openssh_key"
            if len(data) in parse_declared_lengths(lambda pos, n: data[pos : pos + n])
            else None
        )
    outer = _parse_der_elements(data)
    if [tag for tag, _ in outer] != [_SEQUENCE] or not (
        fields := _parse_der_elements(outer[0][1])
    ):
        return None
    tags, values = (list(column) for column in zip(*fields, strict=True))
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _parse_algorithm_oid(values[0]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    if values[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if tags == [_INTEGER] * 6:
        return "dsa_key"
    if tags[:2] == [_INTEGER, _OCTETS] and len(values[1]) >= 20:
        return "ec_key"
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
        and _parse_algorithm_oid(values[1])
        and len(_parse_der_elements(values[2])) == 1
    ):
        return "pkcs8_key"
    return None


def is_signed_token(token: str) -> bool:
    """Check for JWS structure: three parts, a JSON header with ``alg``, and a valid signature length for it."""
    if len(parts := token.split(".")) != 3:
        return False
    try:
        algorithm = json.loads(from_base64(parts[0]))["alg"]
        return len(from_base64(parts[2])) in _SIGNATURE_BYTES[algorithm] and bool(
            from_base64(parts[1])
        )
    except (ValueError, LookupError, TypeError, RecursionError):
        return False


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse consecutive DER elements as ``(tag, content)``. Return ``[]`` unless they span the input exactly."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length == 0x80:
            return []
        if length > 0x80:
            length_octets = length - 0x80
            length = int.from_bytes(data[offset : offset + length_octets])
            offset = offset + length_octets
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements if offset == len(data) else []


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    """Return the leading OID of an AlgorithmIdentifier, or empty bytes if there is none."""
    fields = _parse_der_elements(identifier)
    return fields[0][1] if fields and fields[0][0] == _OBJECT_ID else b""
