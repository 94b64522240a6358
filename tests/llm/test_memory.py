import inspect

from holdercheck.llm import memory


def test_releases_memory_after_call_and_after_generator_is_exhausted(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release_unused", lambda: events.append("released"))

    @memory.with_memory_release
    def double(value):
        return 2 * value

    @memory.with_memory_release
    def repeat(value, times):
        yield from [value] * times

    events.append(double(2))
    for value in repeat("batch", 2):
        events.append(value)
    assert events == ["released", 4, "batch", "batch", "released"]
    assert inspect.getfullargspec(repeat).args == ["value", "times"]
