import json

from pyspark import cloudpickle

from tidewatch.operators import enrichment as en
from tidewatch.operators import replies as rp


class FlakyClient:
    """A made-up chat client for the test: fails twice for event 'b', always for 'c'."""

    def __init__(self):
        self.calls = {}

    def __call__(self, system, user):
        key = user.split("Event id: ")[1].split("\n")[0]
        self.calls[key] = self.calls.get(key, 0) + 1
        if key == "c" or (key == "b" and self.calls[key] < 3):
            raise TimeoutError("made-up timeout")
        if key == "d":
            return "Sure! Here is the JSON you asked for."
        return json.dumps({"event_summary": f"summary {key}", "user_intent": "browse", "risk_level": "medium",
                           "risk_explanation": "made up", "confidence": 0.5})


def flaky_factory():
    return FlakyClient()


cloudpickle.register_pickle_by_value(__import__(__name__))


def _events(spark):
    rows = [(k, "click", None, 10.0, -0.1, -1) for k in ("a", "b", "c", "d")]
    return spark.createDataFrame(rows, "event_id string, event_type string, timestamp timestamp, value double, anomaly_score double, anomaly_flag int")


def test_prompts_are_filled_and_keyed(spark):
    out = en.render_prompts(_events(spark), en.INSIGHT_PROMPT).collect()
    assert all(r.user_prompt.startswith(f"Event id: {r.event_id}\nEvent type: click") for r in out)
    assert len({r.request_id for r in out}) == 4
    assert all(r.prompt_version == en.INSIGHT_PROMPT.name for r in out)


def test_completion_retries_and_keeps_every_row(spark):
    prompts = en.render_prompts(_events(spark), en.INSIGHT_PROMPT)
    answered = en.complete_prompts(prompts, flaky_factory, max_attempts=3, backoff_seconds=0.0, partitions=1)
    keep = [c for c in answered.columns if c not in ("system_prompt", "user_prompt")]
    rows = {r.event_id: r for r in en.merge_request_error(rp.validate_replies(answered, rp.INSIGHT, keep=keep)).collect()}
    assert rows["a"].structured_output_valid and rows["a"].attempts == 1
    assert rows["b"].structured_output_valid and rows["b"].attempts == 3
    assert not rows["c"].structured_output_valid and rows["c"].error_message == "request_failed: TimeoutError"
    assert rows["c"].raw_response is None and rows["c"].attempts == 3
    assert not rows["d"].structured_output_valid and rows["d"].error_message == "invalid_json"
