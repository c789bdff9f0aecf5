"""Generate small random tables that satisfy key constraints but are otherwise full of edge cases.

All prompts, replies and malformed files in this module are synthetic test data.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta

from judgeworks.operators.rubric import DEFECT_CAPS, CRITERIA
from judgeworks.vocabulary import (
    ANSWER_COLUMNS,
    CANDIDATES,
    REASONING_COLUMNS,
    SCORE_COLUMNS,
    SECTION_COLUMNS,
    STAGES,
    VERDICT_COLUMNS,
)

EPOCH = datetime(2026, 3, 1, tzinfo=UTC)
Q = "Question:"
A = "Answer from the finetuning:"
K = "Relevant Information Chunks::"

FRAGMENTS = [
    *[
        "word",
        "Rate 12",
        "N/A",
        "#",
        ",",
        '"',
        "'",
        "\\",
        "{",
        "}",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
    ],
    *["\x1f", "\x85", "\xa0", "\xe9", "\N{LINE SEPARATOR}", "\N{ZERO WIDTH SPACE}"],
    *["\N{IDEOGRAPHIC SPACE}", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"],
]
NON_OBJECT_REPLIES = [
    *[
        None,
        "",
        " ",
        "not json",
        "{} x",
        "{'answer': 'a'}",
        '{"answer": "a",}',
        '{"answer": "a',
    ],
    *['```json\n{"answer": "a"}\n```', '{"answer": "a\nb"}', '{"answer": "\\q"}'],
    '{"answer": nan}',
    *[
        "[]",
        "null",
        "0.5",
        '"{}"',
        '[{"answer": "a"}]',
        "} {",
        'See {"best_answer": "x"}.',
    ],
]
EDGE_CASE_ANSWERS = [
    *[
        "{}",
        '{"Answer": "a"}',
        '{"answer": null}',
        '{"answer": true}',
        '{"answer": 1.50}',
    ],
    *[
        '{"answer": ["a", {"k": null}]}',
        '{"answer": "a", "answer": ""}',
        '\n {"answer": NaN}\r\n',
    ],
]
SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.1,
    8.0,
    0.0,
    1.0,
    0.8,
    0.58,
    0.7,
    0.82,
    0.94,
]
LABELS = [
    *CANDIDATES * 3,
    None,
    "",
    "tie",
    "Base_Answer",
    "base_answer ",
    *FRAGMENTS[-2:],
]
DEPLOYMENTS = ["tuned-a", "tuned-b", "Tuned-B", "plain", ""]
RUN_IDS = list(range(1, 13))
UNKNOWN_RUN_ID = 99


def build_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseTableBuilder(seed).tables()


class _EdgeCaseTableBuilder(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        ids = {
            self.randrange(-(2**bits), 2**bits)
            for bits in (6, 16, 42, 62)
            for _ in range(45)
        }
        records = [
            {
                "record_id": i,
                "dataset_id": self.choice([1, 1, 1, 2, 2, 3, 5]),
                **self.record(),
            }
            for i in sorted(ids)
        ]
        pairwise_replies = [
            {
                "reply_id": i,
                "run_id": self.run(),
                "record_id": i % 7,
                "content": self.pairwise(),
            }
            for i in range(150)
        ]
        tables = {
            "eval_runs": [self.run_row(run_id) for run_id in RUN_IDS],
            "question_records": records,
            "record_lines": [self.line(n) for n in range(-20, 280)],
            "model_calls": self.with_copies(self.calls([*sorted(ids), 2**62 + 1])),
            "pairwise_replies": self.with_copies(pairwise_replies),
            "answer_scores": [self.verdict(i) for i in range(-100, 1400)],
            "saved_answers": self.answers(),
            "bad_responses": self.with_copies([self.letter() for _ in range(150)]),
            "rubric_marks": self.with_copies(self.marks()),
            "result_files": self.files(),
        }
        for rows in tables.values():
            self.shuffle(rows)
        return tables | {
            "token_prices": [self.price(price_id) for price_id in range(40)]
        }

    def price(self, price_id: int) -> dict:
        return {
            "price_id": price_id,
            "deployment": self.mostly(
                self.choice(DEPLOYMENTS[1:]), DEPLOYMENTS[0].swapcase()
            ),
            "token_kind": self.mostly(
                self.choice(["prompt", "completion"]), "cached", "Prompt"
            ),
            "valid_from": EPOCH + timedelta(minutes=20 * self.randrange(4)),
            "price_per_million": self.mostly(
                self.random(), None, math.nan, math.inf, -1.0, 0.0
            ),
        }

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )

    def text(self, fragments=FRAGMENTS) -> str | None:
        return self.mostly(
            "".join(self.choices(fragments, k=self.randrange(1, 7))), None, "", " "
        )

    def run(self) -> int:
        return self.choice([*RUN_IDS, *[1] * 5, UNKNOWN_RUN_ID])

    def index(self) -> int:
        return self.mostly(self.randrange(40), 0, -1, 2**40, 4096)

    def run_row(self, run_id: int) -> dict:
        started = EPOCH + timedelta(days=self.randrange(4))
        return {
            "run_id": run_id,
            "dataset_id": self.choice([1, 1, 2, 2, 3, 4]),
            "ft_deployment": self.choice(DEPLOYMENTS),
            "pv_deployment": self.choice(DEPLOYMENTS[2:]),
            "max_workers": 4,
            "batch_size": 10,
            "max_records": [None, 0, None, 7, -7, 1000, None, -(2**31)][run_id % 8],
            "started_at": started,
            "finished_at": (
                None if run_id % 2 else started + timedelta(seconds=self.random() * 99)
            ),
        }

    def record(self) -> dict:
        parts = [self.text() or "" for _ in range(4)]
        well_formed = f"{parts[0]}{Q}\n{parts[1]}\n{A}{parts[2]}{K}{parts[3]}"
        malformed = self.text(
            [Q, Q + "\n", "\nAnswer", A, K, *FRAGMENTS[-6:], "x", "\n"]
        )
        message = {
            "role": self.text(),
            "content": self.choice([well_formed, malformed]),
        }
        return {
            "messages": self.mostly([message], None, [], [None], [message, message]),
            "reference_answer": self.mostly({"answer": self.text()}, None),
            "topic": self.text(),
        }

    def line(self, number: int) -> dict:
        overrides = [
            {"topic": 1},
            {"messages": {}},
            {"messages": [[]]},
            {"messages": ""},
            {"other": 1},
        ]
        overrides += [{"reference_answer": "a"}, {"messages": [{"content": False}]}]
        record = self.record() | self.mostly({}, *overrides)
        text = json.dumps(record, ensure_ascii=self.random() < 0.5)
        return {
            "file_name": self.mostly(
                "big.jsonl", "a b+%41.jsonl", "x/y=z:1", "_hidden", "", "007"
            ),
            "line_no": number * 3,
            "line_text": self.mostly(
                text, *NON_OBJECT_REPLIES[1:], "\t \r", "\xa0", "{}", '{"a":\n1}'
            ),
        }

    def verdict_reply(self) -> str:
        edge_cases = [
            "0.9",
            " 0.9",
            "1e-1",
            "high",
            "NaN",
            "1e999",
            ".5",
            True,
            [0.2],
            10**400,
            *SCORES,
        ]
        fields = {
            name: self.mostly(self.score(), *edge_cases)
            for name in SCORE_COLUMNS.values()
        }
        fields |= {
            name: self.mostly(self.text(), 3) for name in REASONING_COLUMNS.values()
        }
        fields["best_answer"] = self.choice([*LABELS, 1])
        sampled_fields = {
            name: value for name, value in fields.items() if self.random() < 0.9
        }
        return json.dumps(sampled_fields)[:-1] + self.mostly(
            "}", ', "best_answer": "again"}', ', "": {}}'
        )

    def calls(self, record_ids: list[int]) -> list[dict]:
        keys = [(self.run(), self.choice(record_ids)) for _ in range(450)]
        keys += [keys[0]] * 25
        key_stages = [(key, stage) for key in keys for stage in STAGES]
        call_specs = [
            spec for spec in key_stages for _ in range(self.mostly(1, 0, 2, 3))
        ]
        call_specs += [(key, "warm-up") for key in [*keys[:5], (1, 2**62 + 2)]]
        self.shuffle(call_specs)
        return [self.call(i, *key, stage) for i, (key, stage) in enumerate(call_specs)]

    def call(self, call_id: int, run_id: int, record_id: int, stage: str) -> dict:
        content = (
            self.verdict_reply()
            if stage == "judge"
            else json.dumps({"answer": self.text()})
        )
        started = EPOCH + timedelta(
            seconds=30 * self.randrange(120), microseconds=self.mostly(0, 1)
        )
        return {
            "call_id": call_id,
            "run_id": run_id,
            "record_id": record_id,
            "stage": stage,
            "attempt": self.mostly(1, 2, 3),
            "deployment": self.choice(DEPLOYMENTS) if call_id > 2 else "idle",
            "started_at": started,
            "latency_ms": self.choice(
                [None, 0, -5, *[30_000, 60_000, 77, 2**31 - 1] * (call_id > 2)]
            ),
            "success": self.random() < 0.88,
            "content": self.mostly(content, *NON_OBJECT_REPLIES, *EDGE_CASE_ANSWERS),
            "error": self.choice([None, "Error 429", "timeout"]),
            "prompt_tokens": self.mostly(40, None, 2**31 - 1),
            "completion_tokens": self.mostly(9, None, 32677, 32678, 2**31 - 1),
            "logged_at": started + timedelta(hours=self.mostly(0, 36)),
        }

    def pairwise(self) -> str | None:
        def random_scores():
            scores = [
                self.choice([0.2, 0.5, 1]),
                self.choice([0.5, 1]),
                self.choice([0.5, 0.505, 1]),
            ]
            return self.mostly(
                scores, None, [], scores[:1], scores[:2], ["1", 1, 1], [1, 1, math.nan]
            )

        fields = {
            "generated_answer_scores": random_scores(),
            "reference_answer_scores": random_scores(),
        }
        return self.mostly(
            json.dumps({"best_answer": self.choice(LABELS), **fields}),
            *NON_OBJECT_REPLIES,
        )

    def score(self) -> float | None:
        return self.mostly(round(self.random(), self.choice([1, 2, 2, 15])), *SCORES)

    def verdict(self, verdict_id: int) -> dict:
        run_id = self.run() if verdict_id else 77
        scores = [self.score() for _ in CANDIDATES]
        run_overrides = {
            2: [None, *scores[1:]],
            3: [0.5, None, scores[2]],
            4: [None, math.nan, None],
        }
        run_overrides[5] = self.choice(
            [[9.0, 0.1, 0.3], [8.0, 0.2, 0.4], [8.0, 0.7, 0.9]]
        )
        return {
            "verdict_id": verdict_id,
            "run_id": run_id,
            "record_index": None if run_id == 6 else self.mostly(self.index(), None),
            "best_answer": self.choice(LABELS),
            **dict(zip(SCORE_COLUMNS.values(), run_overrides.get(run_id, scores))),
            **{name: self.text() for name in REASONING_COLUMNS.values()},
        }

    def answers(self) -> list[dict]:
        text_columns = (
            "extracted_question",
            "full_message",
            "ckp_answer",
            *ANSWER_COLUMNS,
        )
        keys = {(self.run(), self.index()) for _ in range(900)} | {(88, 0)}
        return [
            {
                "run_id": run_id,
                "record_index": index,
                "topic": self.choice(
                    [None, "", " ", "Wages", " wages ", "\twages", "UNKNOWN"]
                ),
                **{name: self.text() for name in text_columns},
            }
            for run_id, index in sorted(keys)
        ]

    def letter(self) -> dict:
        replies = [
            *NON_OBJECT_REPLIES,
            *EDGE_CASE_ANSWERS,
            *['Sure: {"answer": " {a} "} Done.'] * 15,
        ]
        return {
            "run_id": self.run(),
            "line": self.index(),
            "error": self.choice(
                [None, "", "Extra data", FRAGMENTS[-2] * 50 + str(self.random())]
            ),
            "ft_response": self.choice(replies),
            "pv_response": self.choice(replies),
            "evaluation_response": self.choice([None, self.choice(replies)]),
        }

    def marks(self) -> list[dict]:
        def random_criterion_score():
            edge_cases = [
                None,
                math.nan,
                -0.01,
                0.26,
                *[0.0, 0.1, 0.18, 0.23, 0.25] * 3,
            ]
            return self.mostly(round(self.triangular(0.05, 0.25, 0.25), 3), *edge_cases)

        return [
            {
                "verdict_id": verdict_id,
                "candidate": candidate,
                **{name: random_criterion_score() for name in CRITERIA},
                **{name: self.mostly(False, None, True) for name in DEFECT_CAPS},
            }
            for verdict_id in range(0, 1500, 5)
            for candidate in self.sample([*CANDIDATES, "other"], 3)
        ]

    def csv_file(self, columns: list[str], make_cell) -> str:
        header = self.mostly(
            columns, self.choices([*columns, "other"], k=6), columns[::-1]
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(self.randrange(12)):
            row = [make_cell(name) for name in header]
            writer.writerow(self.mostly(row, row[:2], [], [""], *[row] * 6, [*row, ""]))
        text = buffer.getvalue()
        return self.mostly(
            text, "", "\n", "\n" + text, text + '"cut', text + '"', text.rstrip()
        )

    def files(self) -> list[dict]:
        def make_score_cell(name: str):
            if name == "record_index":
                return self.mostly(self.index(), "1.0", " 1", "x", 2**70, "1\n")
            if name.endswith("_score"):
                return self.mostly(
                    self.score(), "high", "0,5", "1e999", "1e-1", "1d", "0x1p0"
                )
            return self.choice(LABELS) if name == "best_answer" else self.text()

        def make_dead_letter_json() -> str:
            overrides = [
                {"line": "1"},
                {"line": 1.0},
                {"line": True},
                {"error": 5},
                {"Error": "x"},
            ]
            entries = [
                self.letter() | self.mostly({}, *overrides)
                for _ in range(self.randrange(5))
            ]
            text = json.dumps(entries, indent=2)
            return self.mostly(text, "", "{}", "[1]", text[:-2], text + "x", "[{}]")

        folders = [
            "output",
            "Output",
            "_results",
            "a/b result",
            "r%41+:sult",
            "",
            "file=x",
            ".",
        ]
        folders += [f"{self.choice(['RESULTS', 'scratch'])}_{n}" for n in range(30)]
        return [
            {"folder": folder, "file_name": name, "body": body}
            for folder in folders
            for name, body in {
                "answer_scores.csv": self.csv_file(
                    [*VERDICT_COLUMNS, "record_index"], make_score_cell
                ),
                "df_with_answers.csv": self.csv_file(
                    [*SECTION_COLUMNS, *ANSWER_COLUMNS], lambda _: self.text()
                ),
                "bad_responses.json": make_dead_letter_json(),
                self.choice(["notes.txt", "Answer_Scores.csv", ".keep"]): self.choice(
                    ["", "a\n1"]
                ),
            }.items()
            if self.random() < 0.75
        ]
