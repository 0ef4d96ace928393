"""Small raw tables covering edge cases. All IDs and the deliberately malformed fields are synthetic.

The data is skewed: one member and one question account for a third of each event log, and one answer is
duplicated many times.
"""

import random

from beckon.sources.schemas import (
    ANSWER_METRICS,
    CATEGORIES,
    FLAGS,
    QUESTION_LIST_COLUMNS,
)

EDGE_CASE_STRINGS = [
    *["", " ", "-1", "a", "A", "a ", "10", "9"],
    *["x\ty", 'say "hi"', "a\nb", "\\N"],
    # The same letter in two Unicode normalisation forms (NFC and NFD).
    *["\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"],
    # These two sort in opposite orders by code point and by UTF-16 code unit.
    *["\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}"],
]
MEMBER_IDS = (
    [f"M{number}" for number in range(1, 25)] + ["m1", "M1 "] + EDGE_CASE_STRINGS
)
QUESTION_IDS = (
    [f"Q{number}" for number in range(1, 25)] + ["q1", " Q1", "M1"] + EDGE_CASE_STRINGS
)

# The first and last day of each window, plus the adjacent days.
BOUNDARY_DAYS = [
    0,
    3806,
    3807,
    3809,
    3810,
    3813,
    3814,
    3816,
    3817,
    *range(3836, 3839),
    *range(3843, 3848),
]
MALFORMED_TIMES = [
    None,
    "",
    "-1",
    "D3860",
    "D3860-H24",
    "d3860-h1",
    "D3860-H1 ",
    "D3860-H1\n",
    "D３８６０-H1",
    "D123456-H1",
]
MALFORMED_ITEMS = [
    "",
    "-1",
    "{}0",
    "{}01",
    " {}1",
    "{}1 ",
    "{}1234567890",
    "x{}1",
    "{}",
    "{}１",
]
WEIGHTS = [
    "0",
    "0.5",
    "0.5",
    "-0.5",
    "2",
    "2.0",
    "4.5E-4",
    "3.25",
    "NaN",
    "Infinity",
    "",
    ".5",
    "1e3",
]
SCORES = [
    None,
    -5.0,
    -0.0,
    0.0,
    0.5,
    1.0,
    10.0,
    10.5,
    100.0,
    200.0,
    300.0,
    350.0,
    400.0,
    500.0,
    600.0,
    601.0,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_time(*extra_days: int) -> str | None:
        day = rng.choice(
            [*BOUNDARY_DAYS, *range(3852, 3870), *range(3858, 3868), *extra_days]
        )
        if rng.random() < 0.08:
            return rng.choice(MALFORMED_TIMES)
        return f"D{day}-H{rng.choice(['0', '00', '7', '8', '23'])}"

    def make_item_list(prefix: str, weighted: bool = False) -> str | None:
        def make_entry() -> str:
            is_malformed = rng.random() < 0.15
            item = (
                rng.choice(MALFORMED_ITEMS).format(prefix)
                if is_malformed
                else f"{prefix}{rng.randint(1, 22)}"
            )
            return f"{item}:{rng.choice(WEIGHTS)}" if weighted else item

        entries = [make_entry() for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 30]))]
        return ",".join(entries) if entries else rng.choice([None, "", "-1"])

    def make_join_keys() -> dict:
        if rng.random() < 1 / 3:
            return {"uid": "M1", "qid": "Q1"}
        return {
            "uid": rng.choice([*MEMBER_IDS, "gone"]),
            "qid": rng.choice([*QUESTION_IDS, "gone"]),
        }

    def make_member(uid: str) -> dict:
        return {
            "uid": uid,
            **{
                name: rng.choice([None, *EDGE_CASE_STRINGS])
                for name in CATEGORIES
                if name not in FLAGS
            },
            **{name: rng.choice([None, -1, 0, 1, 2, 10]) for name in FLAGS},
            "keywords": rng.choice([None, "-1"]),
            "heat_grade": rng.choice(["0", "0 "]),
            "signup_type": "",
            "score": rng.choice(SCORES),
            "followed": make_item_list("T"),
            "interests": make_item_list("T", weighted=True),
        }

    def make_embeddings(prefix: str) -> list[dict]:
        # Multiples of 1/8 add exactly in floating point, so values that cancel sum to exactly zero.
        vectors = {
            number: [rng.randint(-16, 16) / 8 for _ in range(64)]
            for number in range(1, 19)
        }
        vectors |= {
            2: [-x for x in vectors[1]],
            3: [0.0] * 64,
            4: [1.0] * 63,
            5: [1.0] * 65,
            6: [float("nan")] * 64,
        }
        encoded = {
            f"{prefix}{number}": " ".join(map(str, vector))
            for number, vector in vectors.items()
        }
        encoded |= {
            f"{prefix}7": None,
            f"{prefix}8": f"  {encoded[f'{prefix}8'].replace(' ', '  ')} ",
        }
        encoded |= {
            template.format(prefix): encoded[f"{prefix}1"]
            for template in MALFORMED_ITEMS
        }
        return [{"id": item_id, "embedding": text} for item_id, text in encoded.items()]

    line_numbers = rng.sample([*range(-5, 600), *range(2**40, 2**40 + 600)], 600)
    invites = [
        {
            "line_no": n,
            **make_join_keys(),
            "invite_time": make_time(),
            "label": int(rng.random() < 0.3),
        }
        for n in line_numbers
    ]
    invites_eval = [
        {"line_no": n, **make_join_keys(), "invite_time": make_time(3874, 99999)}
        for n in line_numbers[:120]
    ]
    invites_eval += [
        {"line_no": 2**50 + n, "uid": uid, "qid": qid, "invite_time": "D3870-H5"}
        for n, (uid, qid) in enumerate(
            [("cancels", "Q1"), ("M1", "cancels"), ("unseen", "unseen")]
        )
    ]
    answers = []
    for number in range(400):
        source = rng.choice(invites) if rng.random() < 0.7 else make_join_keys()
        answer = {
            "aid": f"A{number}",
            "qid": source["qid"],
            "uid": source["uid"] if rng.random() < 0.9 else None,
            "answer_time": make_time(3874),
            "body_chars": make_item_list("SW"),
            "body_words": make_item_list("W"),
            **{
                name: rng.choice([None, 0, 0, 1, 126, rng.randint(-3, 99)])
                for name in ANSWER_METRICS
            },
            "likes": rng.choice([None, 3, 2**31 - 1]),
            "thanks": rng.choice([0, 127]),
            "reports": None,
        }
        answers += [answer] * (60 if number == 1 else rng.choice([1, 1, 1, 2]))
    questions = [
        {"qid": qid, "question_time": make_time(3700, 3760, 3761)}
        | {
            name: make_item_list(prefix)
            for name, prefix in QUESTION_LIST_COLUMNS.items()
        }
        for qid in QUESTION_IDS
    ]
    return {
        "invites": invites,
        "invites_eval": invites_eval,
        "members": [
            *map(make_member, MEMBER_IDS),
            {"uid": "cancels", "followed": "T1,T2", "interests": "T9:0.5,T10:-0.5"},
        ],
        "questions": [
            *questions,
            {"qid": "cancels", "topics": "T2,T1,T3", "title_words": "W3"},
        ],
        "answers": answers,
        "topic_vectors": make_embeddings("T"),
        "word_vectors": make_embeddings("W"),
        "char_vectors": make_embeddings("SW"),
    }
