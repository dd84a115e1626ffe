"""URL rules: resolution of links against their page (RFC 3986 section 5.2),
validity checks, seed normalisation and the fetch key of a URL.

A URL is accepted when its scheme is http, https, ftp, file, jar or mailto;
a port, when present, is all digits; and the host is non-empty for http(s)
and holds only letters, digits, '-' and '.'. Errors are values
('bad_scheme', 'bad_port', 'bad_host'), never exceptions.

Seed checks are Spark column expressions (JVM side); link resolution needs
the RFC algorithm, so it runs as a small Python helper inside an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemes a crawl may follow or keep.
ALLOWED_SCHEMES = ("http", "https", "ftp", "file", "jar", "mailto")

_URI = re.compile(r"^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", re.S)
_RELATIVE = re.compile(r"^(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", re.S)
_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*$")


def fetch_key(url: Column) -> Column:
    """The URL with any '#' fragment removed: the identity of a stored fetch."""
    return F.substring_index(url, "#", 1)


def _split(uri: str):
    scheme, auth, path, query, frag = _URI.match(uri).groups()
    if scheme is not None and not _SCHEME.match(scheme):
        # Text before ':' that is not a valid scheme: a relative reference.
        auth, path, query, frag = _RELATIVE.match(uri).groups()
        scheme = None
    return scheme, auth, path, query, frag


def remove_dot_segments(path: str) -> str:
    """RFC 3986 section 5.2.4."""
    out: list[str] = []
    inp = path
    while inp:
        if inp.startswith("../"):
            inp = inp[3:]
        elif inp.startswith("./"):
            inp = inp[2:]
        elif inp.startswith("/./"):
            inp = "/" + inp[3:]
        elif inp == "/.":
            inp = "/"
        elif inp.startswith("/../"):
            inp = "/" + inp[4:]
            if out:
                out.pop()
        elif inp == "/..":
            inp = "/"
            if out:
                out.pop()
        elif inp in (".", ".."):
            inp = ""
        else:
            start = 1 if inp.startswith("/") else 0
            cut = inp.find("/", start)
            seg = inp if cut < 0 else inp[:cut]
            out.append(seg)
            inp = "" if cut < 0 else inp[cut:]
    return "".join(out)


def _merge(base_auth, base_path: str, ref_path: str) -> str:
    if base_auth is not None and base_path == "":
        return "/" + ref_path
    cut = base_path.rfind("/")
    return (base_path[: cut + 1] if cut >= 0 else "") + ref_path


def _lower_host(auth: str) -> str:
    user, at, hostport = auth.rpartition("@")
    if hostport.startswith("["):
        end = hostport.find("]")
        host, rest = hostport[: end + 1], hostport[end + 1:]
    else:
        host, colon, port = hostport.partition(":")
        rest = colon + port
    return f"{user}{at}{host.lower()}{rest}"


def _compose(scheme, auth, path, query, frag) -> str:
    out = ""
    if scheme is not None:
        out += scheme.lower() + ":"
    if auth is not None:
        out += "//" + _lower_host(auth)
    out += path
    if query is not None:
        out += "?" + query
    if frag is not None:
        out += "#" + frag
    return out


def resolve(base: str, ref: str) -> str:
    """Resolve ``ref`` against the absolute URL ``base`` (RFC 3986 5.2.2, strict);
    scheme and host come out lower case, other characters unchanged."""
    bs, ba, bp, bq, _ = _split(base)
    rs, ra, rp, rq, rf = _split(ref)
    if rs is not None:
        ts, ta, tp, tq = rs, ra, remove_dot_segments(rp), rq
    elif ra is not None:
        ts, ta, tp, tq = bs, ra, remove_dot_segments(rp), rq
    elif rp == "":
        ts, ta, tp, tq = bs, ba, bp, (rq if rq is not None else bq)
    elif rp.startswith("/"):
        ts, ta, tp, tq = bs, ba, remove_dot_segments(rp), rq
    else:
        ts, ta, tp, tq = bs, ba, remove_dot_segments(_merge(ba, bp, rp)), rq
    return _compose(ts, ta, tp, tq, rf)


def url_error(url: str) -> str | None:
    """The first failed rule of an absolute URL, or None when it is accepted."""
    scheme, auth, _, _, _ = _split(url)
    if scheme is None or scheme.lower() not in ALLOWED_SCHEMES:
        return "bad_scheme"
    scheme = scheme.lower()
    hostport = (auth or "").rpartition("@")[2]
    if hostport.startswith("["):
        host = hostport[: hostport.find("]") + 1]
        port_part = hostport[len(host):]
        port = port_part[1:] if port_part.startswith(":") else None
    else:
        host, colon, port = hostport.partition(":")
        port = port if colon else None
    if port is not None and port != "" and not port.isdigit():
        return "bad_port"
    if port is not None and port and not port.isascii():
        return "bad_port"
    if scheme in ("http", "https") and host == "":
        return "bad_host"
    if host and not all(ch.isalnum() or ch in "-." for ch in host):
        return "bad_host"
    return None


def resolve_link(base: str | None, href: str | None) -> tuple[str | None, str | None]:
    """(dst_url, error) for one extracted href: trimmed, resolved, checked.
    mailto links are kept as written."""
    if href is None or base is None:
        return None, "bad_scheme"
    ref = href.strip()
    scheme = _split(ref)[0]
    if scheme is not None and scheme.lower() == "mailto":
        return ref, None
    try:
        dst = resolve(base, ref)
    except (ValueError, AttributeError):
        return None, "bad_host"
    err = url_error(dst)
    return (None, err) if err else (dst, None)


# Seed checks as Spark expressions --------------------------------------------

_BLANK_EDGES = r"^\s+|\s+$"
_SCHEME_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def normalise_seed(url: Column) -> Column:
    """Trim blanks and lower-case the scheme; null stays null."""
    trimmed = F.regexp_replace(url, _BLANK_EDGES, "")
    scheme = F.regexp_extract(trimmed, _SCHEME_RE, 1)
    return F.when(scheme == "", trimmed).otherwise(
        F.concat(F.lower(scheme), F.substring(trimmed, F.length(scheme) + 1, 1 << 30)))


def seed_error(url: Column) -> Column:
    """First failed seed rule: 'empty', 'no_scheme', 'bad_scheme', 'bad_port',
    'bad_host'; null for an accepted seed."""
    norm = normalise_seed(url)
    scheme = F.regexp_extract(norm, _SCHEME_RE, 1)
    auth = F.regexp_extract(norm, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    has_auth = norm.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://")
    hostport = F.regexp_extract(auth, r"([^@]*)$", 1)
    has_port = hostport.contains(":")
    port = F.regexp_extract(hostport, r":([^:]*)$", 1)
    host = F.regexp_replace(hostport, r":[^:]*$", "")
    allowed = F.lower(scheme).isin(*ALLOWED_SCHEMES)
    http = F.lower(scheme).isin("http", "https")
    return (
        F.when(url.isNull() | (norm == ""), F.lit("empty"))
        .when(scheme == "", F.lit("no_scheme"))
        .when(~allowed, F.lit("bad_scheme"))
        .when(has_auth & has_port & (port != "") & ~port.rlike(r"^[0-9]+$"), F.lit("bad_port"))
        .when(http & (host == ""), F.lit("bad_host"))
        .when((host != "") & ~host.rlike(r"^[\p{L}\p{N}.\-]+$"), F.lit("bad_host"))
    )
