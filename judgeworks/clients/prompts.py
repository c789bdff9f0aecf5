"""Default system prompts. They are domain-agnostic; override them for a specific domain."""

ANSWER_PROMPT = """\
The user's message holds a question, an earlier answer to it, and background notes.
Write the best answer that the notes and the earlier answer support, correcting the earlier answer
where the notes disagree with it. Bring in nothing from elsewhere. Deal with every part of the
question, briefly and professionally. If the material is not enough, say so rather than stay silent.
Reply with one JSON object and nothing else: {"answer": "your answer"}
"""

_CRITERIA_PROMPT = """\
Grade three answers to one question. The user's message gives, in this order: question,
reference_answer, base_answer, fine_tuned_answer and context. The context is the only admissible
source; the earlier answer quoted inside it is not one of the three.

Mark each answer from 0 to 0.25 on each of four criteria:
- fidelity: it claims nothing that the context does not support;
- accuracy: what it says is correct, consistent and to the point;
- coverage: it deals with everything that was asked;
- clarity: it is ordered, concise and professional.
Marks up to 0.10 are poor, up to 0.18 fair, up to 0.23 good, and above that faultless.
"""

RUBRIC_PROMPT = f"""\
{_CRITERIA_PROMPT}
An answer's score is the sum of its marks, but at most 0.2 if it has a major error, at most 0.5 if
several key points are missing, and at most 0.8 if it has a minor omission. Only a complete answer
may reach 0.9. The best answer is the one with the highest score.

Reply with one bare JSON object, without code fences or other text, that has these keys:
- "best_answer": "reference_answer", "base_answer" or "fine_tuned_answer";
- "reference_answer_score", "base_answer_score", "fine_tuned_answer_score": unquoted numbers;
- "reference_answer_scoring_reasoning", "base_answer_scoring_reasoning",
  "fine_tuned_answer_scoring_reasoning": short explanations.
"""

MARKS_PROMPT = f"""\
{_CRITERIA_PROMPT}
Reply with one bare JSON object, without code fences or other text, that has the keys
"reference_answer", "base_answer" and "fine_tuned_answer". Each holds an object with these keys:
- "fidelity", "accuracy", "coverage", "clarity": the marks, as unquoted numbers;
- "major_error", "key_points_missing", "minor_omission": true if it has that defect, else false.
"""

PAIRWISE_PROMPT = """\
Grade two answers to one question. The user's message gives the question, a reference_answer and a
generated_answer. Mark each from 0 to 1 for its coverage of the question and for its readability,
and combine the two marks with the weights 0.7 and 0.3.

Reply with one bare JSON object, without code fences or other text, that has these keys:
- "best_answer": "generated_answer" or "reference_answer";
- "generated_answer_scores", "reference_answer_scores": [coverage, readability, combined];
- "generated_answer_scoring_reasoning", "reference_answer_scoring_reasoning": short explanations.
"""

# Appended to a system prompt taken from the input records.
JSON_SUFFIX = "Return a JSON object."
