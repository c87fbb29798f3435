"""Small synthetic tables covering edge cases. Many rows are intentionally malformed."""

import random
from datetime import datetime

from tests.helpers import INF, NAN, append_table_file

BOM = chr(0xFEFF)
NO_BREAK = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BETA = chr(0x3B2)
GENES = [f"G{i}" for i in range(40)]


def day(day_of_month, hour=0):
    return datetime(2025, 3, day_of_month, hour)


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    tables = {
        "protein_intensities": _make_intensities(rng),
        "intensity_revisions": REVISIONS,
        "uploads": [
            (upload_id, "file.csv", *design)
            for upload_id, (design, _) in UPLOADS.items()
        ],
        "upload_lines": _numbered(
            {
                99: "Gene\nA",
                **{upload_id: text for upload_id, (_, text) in UPLOADS.items()},
            }
        ),
        "gene_sets": _gene_sets(rng),
        "gmt_lines": [(line_id, *line) for line_id, line in enumerate(GMT_LINES)],
        "interactions": _make_interactions(rng),
        "interaction_responses": [
            (response_id, *response) for response_id, response in enumerate(RESPONSES)
        ],
        "protein_sequences": _generate_sequences(rng),
        "fasta_lines": _numbered(FASTA_FILES),
        "scanner_lines": _numbered(SCANNER_FILES),
        "motif_library": MOTIFS,
    }
    for table_name, rows in tables.items():
        append_table_file(data_dir, table_name, rows[1::2])
        append_table_file(data_dir, table_name, rows[0::2])


def _numbered(files):
    return [
        (file_id, line_no, line)
        for file_id, text in files.items()
        if text is not None
        for line_no, line in enumerate(text.split("\n"), 1)
    ]


def _make_intensities(rng):
    rows = [
        (1, "P1", "TP53", 10, 11, 12, 12, 13.5, 13.9, day(1, 23)),
        (1, "P1", "TP53", 10, 11, 12, 12, 13.5, 13.9, day(2)),
        (1, "P2", f"brca1;{NO_BREAK}BARD1\t;;BRCA1", 15, 15.2, 14.9, 13, 13.1, 13.1),
        (1, "P3", "EGFR", 8, 9, 10, 9, 8, 10.3, day(1)),
        (1, "P4", None, 5, 5.5, 6, 6.1, 6.7, 7, day(1)),
        (1, "P5", "MYC;t", 7.1, 7.2, 7.3, 8.1, 8.2, 8.3, day(1)),
        (1, "P6", "ACTB", 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, day(1)),
        (1, "P7", "KRAS;TP53", 6, NAN, 7, 7, 9, 8.2, day(3)),
        (1, "P8", f"{WIDE_SPACE}{BETA}cat", 4, 4.1, 4.2, 4.585, 4.695, 4.775, day(3)),
        (1, "P9", "ATM", None, INF, -INF, 5, 6, 7, day(3)),
        (1, "", "", 0.1, 0.2, -0.3, 1, 1.2, 0.9, day(3)),
        (1, " P,11 ", ' a "b",\r\nc\\', -1, -1.1, -0.9, 2, 2.1, 2.3, day(3)),
        (1, "P12", " ; ", 0.1, 0.1, 0.1, 0.1, None, 0.1, day(3)),
        (1, "P13", "LOWSIGNALPROTEIN", 1, 1.1, 0.9, 3, 3.3, 2.8, day(3)),
        (2, "P1", "TP53", 1, 2, 3, 4, 5, 6.5, day(4)),
        (3, "P1", None, None, None, None, None, None, None),
        (4, "P1", "G1;G2", 1, 2, 3, 3, 2, 1, day(4)),
        (4, "P2", "G3", 1, None, 3, 3, 2, None, day(4)),
        (5, "P1", "MYC", 1, 1, 1, 2, 2, 2, day(4)),
        (5, "P2", "KRAS", 5, 5, 5, 3, 3, 3, day(4)),
    ]
    for study_id in (1, 6, 6):
        for gene in GENES:
            effect = rng.choice([0, 0, 1.2, -2])
            intensities = [
                round(rng.gauss(20 + effect * (i > 2), 0.3), 3) for i in range(6)
            ]
            rows.append(
                (study_id, f"P{gene}", gene, *intensities, day(rng.randint(1, 9)))
            )
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


REVISIONS = [
    (1, 1, 1, "P1", "TP53", 10, 11, 12, 7, 8, 9.2, False, day(9)),
    (1, 1, 1, "P1", "TP53", 10, 11, 12, 7, 8, 9.2, False, day(9)),
    (2, 1, 1, "P1", "OLD", 1, 1, 1, 1, 1, 1, False, day(8)),
    (3, 3, 1, "P2", None, 1, 1, 1, 5, 5, 5, False, day(8)),
    (4, 3, 1, "P2", None, 1, 1, 1, 5, 5, 5, True, day(8)),
    (5, 4, 1, "P3", "EGFR", None, None, None, None, None, None, True, day(7)),
    (6, 4, 1, "P3", None, NAN, 9, 10, INF, 12, 13.1, False, day(8)),
    (7, 15, 7, "P1", "TP53", 1, 2, 3, 4, 5, 6.5, False, day(8)),
    (8, 900, 8, "P0", "NEW", 1, 2, 3, 4, 5, 6, False, day(8)),
    (9, 901, 9, "P0", "NONE", 1, 2, 3, 4, 5, 6, True, day(8)),
]

_PAIRED_SAMPLES = (["S1", "S2"], ["R1", "R2"])
UPLOADS = {
    1: (
        (*_PAIRED_SAMPLES, NAN, None),
        f'{BOM}"Protein_ID", Gene\t,S1,S2,R1,R2,S1\r\n'
        'P1,"A, ""b""",1,2,3,4.1,99\r\n'
        f" {NO_BREAK}\r\n"
        'P2,"open,1,2,3,4\n'
        "P3,C,1,2,3,4,5,6\n"
        "P4, d ,1d,NaN\n"
        ',,"1,5", +2.e0 ,1e999,.5\n'
        "P6,E,1,2,2,3\n"
        "P6,E,1,2,2,3\n"
        ",,,,,,",
    ),
    2: (
        (*_PAIRED_SAMPLES, 0.5, 0.0),
        f"{BOM}\n\nR2,R1,Gene,S2,S1\n4,3,A,1,1\n1,1,B,1,1",
    ),
    3: (_PAIRED_SAMPLES, f"\n{BOM}Gene,S1,S2,R1,R2\nA,1,2,3,4"),
    4: (_PAIRED_SAMPLES, "gene,S1,R2\nA,1,2"),
    5: (_PAIRED_SAMPLES, "Gene,S1,S2,R1,R2\n\r"),
    6: (_PAIRED_SAMPLES, None),
    7: ((["S1", "S2"], ["R1"]), "Gene,S1,S2,R1\nA,1,2,3"),
    8: (([], []), "Gene\nA"),
    9: ((["S1", None], ["R1", "R2"]), "Gene,S1\nA,1"),
    10: ((["S1"], ["S1"]), BOM),
    11: ((["Gene"], ["R.1"]), "Gene,R.1\n1,5"),
    12: (
        (list("abcde"), list("vwxyz")),
        "Gene,a,b,c,d,e,v,w,x,y,z\nA,1,2,3,4,5,2,4,4.5,6,7.7",
    ),
}

GMT_LINES = [
    ("mine", "repair\tfirst\ttp53\t BRCA1 \t\tTP53\tT\r"),
    ("mine", f"{NO_BREAK}repair\t\tBARD1\tATM"),
    ("mine", "\tno term\tMYC"),
    ("mine", "no genes\tsaid here"),
    ("mine", "alone"),
    ("mine", ""),
    (" Other", "wide\t-\t" + "\t".join(GENES[:25])),
    (" Other", "narrow\t-\t" + "\t".join(GENES[20:30])),
]


def _gene_sets(rng):
    memberships = [
        (library, "rat", "repair", gene)
        for library in ("pathway", "go_bp")
        for gene in ("tp53", " TP53", "BRCA1", "T", "", None, "ATM", f"{BETA}CAT")
    ]
    for library in ("pathway", "go_bp", "go_mf", "go_cc"):
        for i in range(30):
            genes = rng.sample([*GENES, "MYC", "T"], rng.randint(1, 12))
            memberships += [
                (library, ("rat", "fly")[i % 2], f"t{i // 2}", gene) for gene in genes
            ]
        memberships += [(library, "fly", "unmeasured", f"U{i}") for i in range(300)]
    return memberships


def _make_interactions(rng):
    reports = [
        ("TP53", "BRCA1", 0.9, day(5)),
        (" brca1", "tp53", 0.7, day(2, 23)),
        ("TP53", "BRCA1", 0.2, day(1)),
        ("TP53", "TP53", 0.8),
        ("T", "MYC", 0.99),
        ("MYC", "KRAS", 1.5),
        ("LOWSIGNALPROTEIN", f"{BETA}cat", 0.75),
        ("BARD1", "KRAS", NAN),
        ("BARD1", "MYC", INF),
        ("BARD1", "TP53", None),
        ("BARD1", None, 0.9),
        (NO_BREAK, "BARD1", 0.9),
        ("SOLO", "solo", 0.9),
    ]
    reports += [
        (*rng.sample(GENES, 2), round(rng.uniform(0.5, 1), 2)) for _ in range(110)
    ]
    reports += [("TP53", f"X{i}", rng.choice([0.7, 0.8])) for i in range(70)]
    rows = [
        (interaction_id, *report) for interaction_id, report in enumerate(reports, 1)
    ]
    return rows + rows[:5]


def _make_interaction_response(*pairs):
    lines = ["\t".join(["i", "j", a, b, *"0000000", score]) for a, b, score in pairs]
    return "\n".join(["\t".join(["i", "j", "a", "b", *"0000000", "0.9"]), *lines])


RESPONSES = [
    (
        200,
        "\n \n"
        + _make_interaction_response(
            ("a", "B", "0.9"), ("B", " A", "0.8\r"), ("A", "B", "0.1")
        )
        + "\t\n",
    ),
    (
        200,
        _make_interaction_response(
            ("A", "B", "7e-1"), ("C", "D", "1"), ("D", "", "1"), ("D", "E", "NA")
        ),
    ),
    (
        200,
        _make_interaction_response(("A", "A", "0.9"), ("A", "B", "Infinity"))
        + "\n\ni\tj\tA\tC\t0.9",
    ),
    (
        200,
        _make_interaction_response(*((f"N{i}", f"N{i + 1}", "0.9") for i in range(24))),
    ),
    (200, _make_interaction_response()),
    (200, ""),
    (200, None),
    (500, _make_interaction_response(("A", "B", "0.9"))),
    (None, _make_interaction_response(("A", "B", "0.9"))),
]


def _generate_sequences(rng):
    sequences = [
        ("TP53", "AAAA"),
        (" tp53", "SSSSSSSKSAKTRSRRRRPAKKLPKWKYKKKA*"),
        ("TP53", ""),
        ("TP53", None),
        ("BRCA1", "sssLALALX"),
        ("T", "PPPP"),
        (None, "YEYD"),
        (" ", "GGG"),
    ]
    sequences += [
        (gene, "".join(rng.choices("AGKLPQRSTDEY", k=30))) for gene in GENES[3:]
    ]
    return [(seq_id, *sequence) for seq_id, sequence in enumerate(sequences, 1)]


FASTA_FILES = {
    1: f"stray\n>tp53 first > second\r\nAC D\r\n;note\n\nef{NO_BREAK}*\n"
    f">\nKK\n> \t{BETA}x y\n>A\n >B",
    2: "no header at all",
    3: ">A\nMM\n>A\nNN",
}

SCANNER_FILES = {
    1: "motif\tgene\tstart\n#M1\tTP53\t5\nM1\ttp53\t10\nM1\t TP53\t2\t9\r\n"
    "M1\tG4\t0\nM1\tG5\t?\nM1\t\t4",
    2: "M1\tTP53\t010\r\nm1\tG6\t1234567890\n\tG6\t1\nM1\n\n #M\tTP53\t1\nM1\tG7\t+3",
    3: "\n".join(f"M{i % 3}\t{gene}\t{i + 1}" for i, gene in enumerate(GENES)),
}

MOTIFS = [
    ("M1", None, "Docking"),
    ("PKA", "LAL", "Shadowed"),
    ("pka", "LAL", None),
    ("START", "^S{2,3}", "Targeting"),
    ("END", "[^P]A.$", "Targeting"),
    ("GAPPED", "K.{1,3}[ST]", "Kinase"),
]
