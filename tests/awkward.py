"""Small synthetic input tables in which almost every row is an edge case."""

import hashlib
import random
from datetime import datetime, timedelta, timezone

from tests.samples import ROLES, fastq_bytes, fastq_name, gzipped, make_header

START = datetime(2025, 9, 29, 23, 30, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(hours=24)

MACHINE_TYPE_FILES = [
    (
        3,
        START,
        'CODE\tx\r\nM\tBench\rA\t"Tower ""6"""\nNB\tOld\n NB \tMini\tx\nÉ.\tOdd\nX_1\tNo',
    ),
    (2, START, "<html>Busy</html>"),
    (1, START, None),
]

# Run folder name, followed by the instrument, run and flowcell expected in its headers.
VALID_RUNS = [
    ("240315_M1_0042_FC-1", "M1", "42", "FC-1"),
    ("240316_M1_47_FC-1", "M1", "47", "FC-1"),
    ("240317_M1_048_FC 2%", "M1", "48", "FC 2%"),
    ("20231231_A22_0007_BFC3", "A22", "7", "FC3"),
    ("20240229_A22_0000_A", "A22", "0", ""),
    ("251345_N1B2_9_XFC4", "N1B2", "9", "FC4"),
    ("00000101_M1_123456789012345678_FC5", "M1", "123456789012345678", "FC5"),
    ("15821010_M1_1234567890123456789012_FC6", "M1", "1234567890123456789012", "FC6"),
    ("240401_É.7_3_😀FC\n", "É.7", "3", "😀FC\n"),
]
INVALID_RUN_NAMES = [
    "2403151_M1_1_FC",
    "240315_M1_1_FC_x",
    "240315_m1_1_FC",
    "240315_Éx7_1_FC",
    "240315_VH3_1_FC",
    "240315_55_1_FC",
    "240315_M1_１_FC",
    "240315_M1_1\n_FC",
    "240315_M1__FC",
    "240315_M1_1",
    "240315_M1",
    "240315",
    "abcdef_M1_5_FC",
    "",
]


def tables(seed: int) -> dict[str, list]:
    """Generate rows for all input tables. The landing volume includes every file in the store."""
    rng = random.Random(seed)
    headers = _generate_fastq_headers(rng)
    contents = {
        path: _generate_file_content(rng, header) for path, header in headers.items()
    }
    for folder in _folders(contents):
        if rng.random() < 0.85:
            contents[f"{folder}/sample_sheet.csv"] = rng.choice(
                [None, b"", b"[Data]\n"]
            )
    manifests = _add_archives(rng, contents, headers)
    requests = _requests(rng, list(headers))
    _add_unrequested_lanes(rng, contents, headers)
    folders = _folders(contents) + ["/v/empty_L001", f"/new/{VALID_RUNS[0][0]}_L002"]
    sizes = {
        path: rng.choice([0, 500_000_000] + [rng.randrange(10**11)] * 25)
        for path in contents
    }
    return {
        "machine_type_files": MACHINE_TYPE_FILES,
        "store_files": [
            (path, False, 4096, 0o775, _random_timestamp(rng)) for path in folders
        ]
        + [
            (
                p,
                True,
                sizes[p],
                rng.choice([0o444, 0o446, None]),
                _random_timestamp(rng, 400),
            )
            for p in sizes
        ],
        "fastq_heads": [
            (path, header, rng.choice([None] * 40 + ["", "timed out"]))
            for path, header in [
                *headers.items(),
                ("/gone/" + fastq_name("R1"), make_header()),
            ]
            if rng.random() < 0.99
        ],
        "manifest_files": list(manifests.items()),
        "archive_requests": requests,
        "landing_requests": [
            (*row[:6], rng.choice([20, 20, None]), row[7]) for row in requests
        ],
        "landing_files": [
            (path, False, 0o775, START) for path in folders if rng.random() < 0.9
        ]
        + [
            (path, True, 0o664, _random_timestamp(rng), content)
            for path, content in contents.items()
        ]
        + [
            (path, True, 0o444, START, content)
            for path, content in _generate_corrupt_archives().items()
        ],
        "scan_roots": [
            (
                rng.choice(folders + ["/s", "/s/a/../b", "s", "/absent", *contents][:9])
                + suffix,
                recursive,
            )
            for suffix in ("", "/", "//")
            for recursive in (None, False, True) * 3
        ],
        "run_registrations": [
            (registration_id, name, _random_timestamp(rng))
            for registration_id, name in enumerate(
                [None, *INVALID_RUN_NAMES, *(r[0] for r in VALID_RUNS * 2)]
            )
        ],
        "file_events": _events(rng, headers),
        "fastq_reads": _generate_reads(rng),
    }


def _random_timestamp(rng: random.Random, days: int = 3) -> datetime:
    """Return a timestamp on or just past a half hour, so ties and boundary values are common."""
    return (
        START
        + rng.randrange(days * 48) * DAY / 48
        + rng.choice([0, 0, 0, 1]) * MICROSECOND
    )


def _folders(paths) -> list[str]:
    return sorted({path.rpartition("/")[0] for path in paths})


def _mutate_header(rng: random.Random, header: str) -> str | None:
    read_id, _, description = header.partition(" ")
    fields = read_id.split(":")
    other_run = ":".join(rng.choice(VALID_RUNS)[1:])
    return rng.choice(
        [
            None,
            "",
            "@",
            header[1:],
            "\ufeff" + header,
            "\u00a0" + header,
            f"\v\t {header}\f ",
            read_id,
            ":".join(fields[:3]) + " " + description,
            ":".join([*fields[:3], rng.choice(["", "8", "1101", "01"])])
            + " "
            + description,
            f"@{other_run}:{':'.join(fields[3:])} {description}",
            f"@{other_run}:{':'.join(fields[3:])} {description}",
            header.replace(":", ":0", 1),
            header.rpartition(":")[0],
            header.rpartition(":")[0] + rng.choice([":", ":😀😀", ":A C:x y"]),
            f"{read_id} 3:Y:18:ACGT",
        ]
    )


def _generate_fastq_headers(rng: random.Random) -> dict[str, str | None]:
    """Generate the first header of each FASTQ file outside the archives, keyed by path."""
    parent_dirs = ["/s/a", "/s/～", "/s/😀 +%20", "/s/_b/240101_ZZ1_1_FC"]
    runs = [
        (f"{parent}/{name}", *run)
        for parent in parent_dirs
        for name, *run in VALID_RUNS
    ]
    runs += [(f"/s/c/{name or 'x'}", "M1", "1", "FC") for name in INVALID_RUN_NAMES]
    runs += [(f"/s/d/{VALID_RUNS[0][0]}/{VALID_RUNS[1][0]}/Data", *VALID_RUNS[0][1:])]
    headers = {}
    for folder, instrument, run, flowcell in runs:
        for lane in (1, 2, 9)[: rng.choice([1, 2, 2, 3])]:
            filename_lane = rng.choice([lane, lane, None])
            suffix = rng.choice(
                [".fastq.gz"] * 14 + [".fastq.gz.R1", "\nfastq.gz", "_fastq_gz"]
            )
            for role in ROLES[: rng.choice([4] * 6 + [1, 2, 3])]:
                header = make_header(
                    role[1], lane, instrument, run, flowcell, x=len(headers)
                )
                name = fastq_name(role, filename_lane).replace(".fastq.gz", suffix)
                headers[f"{folder}/{name}"] = (
                    _mutate_header(rng, header) if rng.random() < 0.12 else header
                )
    return headers


def _generate_file_content(rng: random.Random, header: str | None) -> bytes | None:
    if header is None:
        return rng.choice([None, b"", gzipped("")])
    valid_content = fastq_bytes(header)
    edge_cases = [
        header.encode(),
        valid_content[:15],
        valid_content[:-9],
        valid_content[:-8] + bytes(8),
        valid_content + b"junk",
        valid_content + bytes(3) + gzipped("@x\r\n\r\r\n+"),
        valid_content + gzipped(b"\xff\n"),
        gzipped(header[:5]) + gzipped(header[5:] + "\r\nACGT\n\n"),
        gzipped(header),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.1 else valid_content


def _add_archives(
    rng: random.Random, contents: dict, headers: dict
) -> dict[str, str | None]:
    """Add archives and their manifests to the file tree, and return the manifest bodies by path."""
    manifests = {}
    for path in rng.sample(sorted(headers), len(headers) // 2):
        run, name = path.split("/")[-2:]
        lane = name[17:20] if "_L" in name else "001"
        folder = f"{rng.choice(['/v', '/v', '/v/x y', ''])}/{run}_L{lane}"
        name = name if "_L" in name else name.replace("_S0_", "_S0_L001_")
        digest = hashlib.md5(contents[path] or b"").hexdigest()
        if rng.random() < 0.9:
            contents[f"{folder}/{name}"], headers[f"{folder}/{name}"] = (
                contents[path],
                headers[path],
            )
        valid_entry = f"{name}\t{digest}\n"
        edge_cases = [
            valid_entry * 2,
            f"{name}\t{digest.upper()}\r\n\r\n",
            f"{name}\t{digest}\r\r\n",
            f"{valid_entry}{name}\t{'0' * 32}\n",
            f"{name}\t{'f' * 32}\n",
            f"{digest}\t{name}\n",
            f"a/{valid_entry}",
            f"{valid_entry}sample_sheet.csv\t{hashlib.md5(b'').hexdigest()}\n",
        ]
        manifest_path = (
            f"{folder}/{rng.choice([run + '_L' + lane] * 12 + ['other'])}.md5"
        )
        manifests[manifest_path] = manifests.get(manifest_path, "") + rng.choice(
            [valid_entry] * 12 + edge_cases
        )
    bodies = {
        path: rng.choice([body] * 9 + [None, "", body[:-1]])
        for path, body in manifests.items()
    }
    contents |= {
        path: b"\xff" if body is None else body.encode()
        for path, body in bodies.items()
    }
    return bodies


def _generate_corrupt_archives() -> dict[str, bytes | None]:
    """Generate modified, truncated, extended, empty and intact copies of one larger file."""
    original = random.Random(0).randbytes(10_000)
    files = {}
    corrupted = [
        original[:5000] + b"rot" + original[5003:],
        original[:4096],
        original + b"\0",
        None,
    ]
    for lane, content in enumerate([*corrupted, original]):
        name = f"rotten_L00{lane}"
        files[f"/v/{name}/a.fastq.gz"] = content
        files[f"/v/{name}/{name}.md5"] = (
            f"a.fastq.gz\t{hashlib.md5(original).hexdigest()}".encode()
        )
    return files


def _add_unrequested_lanes(rng: random.Random, contents: dict, headers: dict) -> None:
    """Add lanes that have neither an archive nor a request."""
    for name, *run in VALID_RUNS:
        for role in ["R1", *rng.sample(ROLES[1:], rng.choice([1, 3, 3]))]:
            path = f"/s/late/{name}/{fastq_name(role, 5)}"
            headers[path] = make_header(role[1], 5, *run)
            contents[path] = fastq_bytes(headers[path])
        for sample_sheet in rng.sample(
            ["sample_sheet.csv", "A.CSV", "b.csv"], rng.randrange(4)
        ):
            contents[f"/s/late/{name}/{sample_sheet}"] = b""


def _requests(rng: random.Random, paths: list[str]) -> list[tuple]:
    r1_paths = [path for path in paths if "_R1_" in path and path.startswith("/s/")]
    requested_paths = r1_paths * 3 + r1_paths[:1] * 80 + rng.sample(paths, 20)
    requested_paths += ["/s/a", "/gone/" + fastq_name("R1"), fastq_name("R1"), ""]
    rng.shuffle(requested_paths)
    return [
        (
            index - 5,
            _random_timestamp(rng),
            path,
            rng.choice(["/v", "/v/", "/new", "/new//", "/"]),
            rng.choice(
                [path.rpartition("/")[0] + "/sample_sheet.csv"] * 12
                + ["/s/a", "/absent"]
            ),
            rng.choice([None, True, False]),
            rng.choice([None, None, 0, -1, 10**10]),
            rng.choice([None, True, True, False]),
        )
        for index, path in enumerate(requested_paths)
    ]


def _events(rng: random.Random, headers: dict) -> list[tuple]:
    paths = list(headers)[:40] + [
        "/s/a/notes.txt",
        "/s/new/x.fastq.gz",
        "loose.fastq.gz",
    ]
    delays = [timedelta(0)] * 6 + [
        DAY / 2,
        DAY,
        DAY + MICROSECOND,
        90 * DAY,
        -400 * DAY,
    ]
    events = []
    for event_id in range(700):
        path = rng.choice(paths)
        received_at = _random_timestamp(rng, 6)
        header = headers.get(path) or make_header()
        events.append(
            (
                event_id,
                received_at - rng.choice(delays),
                received_at,
                path,
                rng.choice(["written"] * 5 + ["deleted", "touched", "Written"]),
                rng.choice([None, 0, 500_000_000, 500_000_001, 10**10]),
                _mutate_header(rng, header) if rng.random() < 0.3 else header,
            )
        )
    return events + rng.sample(events, 60)


def _generate_reads(rng: random.Random) -> list[tuple]:
    reads = []
    names = [fastq_name(role, lane) for role in ROLES for lane in (1, 2)]
    for folder in ("/u/a", "/u/b", "/u/c", ""):
        for name in [*rng.sample(names, 6), "_R1_001.fastq.gz", "R1_001.fastq.gz"]:
            for record_number in rng.sample([*range(-2, 70), 2**40], 66):
                barcode = "".join(rng.choices("AACGN+", k=rng.choice([4, 4, 4, 5])))
                x = record_number if rng.random() < 0.9 else 1
                header = make_header(
                    run=len(folder), lane=1 + ("L002" in name), barcode=barcode, x=x
                )
                record = [header, "ACGTn", "+", "II!~I"]
                if rng.random() < 0.2:
                    record[0] = _mutate_header(
                        rng, header.replace(":0:", rng.choice([":00:", ":010:"]))
                    )
                if rng.random() < 0.2:
                    record[rng.randrange(1, 4)] = rng.choice(
                        [None, "", "ACGT\n", "AC😀GT", " +"]
                    )
                reads.append((folder, name, record_number, *record))
    return reads + rng.sample(reads, 200)
