"""Column names, keys and constants shared by all tables, files and reports.

Each question has three candidate answers: the reference answer from the dataset, the base model's
answer and the fine-tuned model's answer. Saved results abbreviate the base model as ``pv`` and the
fine-tuned model as ``ft``.
"""

REFERENCE = "reference_answer"
BASE = "base_answer"
FINE_TUNED = "fine_tuned_answer"
CANDIDATES = (REFERENCE, BASE, FINE_TUNED)

# The two answers that a pairwise judge compares.
PAIRWISE_SIDES = ("generated_answer", REFERENCE)

# Verdict field names, as specified in the judge prompt.
SCORE_COLUMNS = {candidate: f"{candidate}_score" for candidate in CANDIDATES}
REASONING_COLUMNS = {
    candidate: f"{candidate}_scoring_reasoning" for candidate in CANDIDATES
}
VERDICT_COLUMNS = ("best_answer", *SCORE_COLUMNS.values(), *REASONING_COLUMNS.values())

# Columns of a saved answer table: the record's sections and each candidate's text.
SECTION_COLUMNS = (
    "extracted_question",
    "prompt",
    "full_message",
    "poka_chunks",
    "full_ft_answer",
    "ckp_answer",
)
ANSWER_COLUMNS = ("o4_ft_answer", "o4_pv_answer")
TEXT_COLUMNS = {
    REFERENCE: "ckp_answer",
    BASE: "o4_pv_answer",
    FINE_TUNED: "o4_ft_answer",
}

# Dead-letter columns for a record whose reply was not valid JSON.
DEAD_LETTER_COLUMNS = ("error", "ft_response", "pv_response", "evaluation_response")

# Files in a result directory and the columns read from each.
SCORES_FILE = "answer_scores.csv"
ANSWERS_FILE = "df_with_answers.csv"
DEAD_LETTERS_FILE = "bad_responses.json"
FILE_COLUMNS = {
    SCORES_FILE: ("record_index", *VERDICT_COLUMNS),
    ANSWERS_FILE: ("record_index", *SECTION_COLUMNS, *ANSWER_COLUMNS),
    DEAD_LETTERS_FILE: ("line", *DEAD_LETTER_COLUMNS),
}
RESULT_FILES = tuple(FILE_COLUMNS)

# Stage names in the call log, one for each model call that a record requires.
ANSWER_STAGES = ("ft", "base")
STAGES = (*ANSWER_STAGES, "judge")

# Columns that identify a run's fine-tuned and base model deployments.
DEPLOYMENT_COLUMNS = ("ft_deployment", "pv_deployment")

# Criteria that a detailed judge scores, and defects that it flags.
CRITERIA = ("fidelity", "accuracy", "coverage", "clarity")
DEFECTS = ("major_error", "key_points_missing", "minor_omission")

# Maximum number of tokens per model reply.
TOKEN_LIMIT = 32678

# Minimum score for a reference answer to count as high quality.
HIGH_QUALITY_THRESHOLD = 0.8

RUN_KEY = ("run_id",)
# The call log keys records by ID; saved results key them by position in the dataset.
RECORD_KEY = ("run_id", "record_id")
SAVED_RECORD_KEY = ("run_id", "record_index")
QUESTION_KEY = ("dataset_id", "record_index")
