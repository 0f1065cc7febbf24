import re

import pytest

from workforge.llm import secrets


# The keys are made up for the test.
@pytest.mark.parametrize("text, want", [
    ("key q7w2mz9x4kt8vb3nh6rj5plc end", ["q7w2mz9x4kt8vb3nh6rj5plc"]), ("Q7W2MZ9X4KT8VB3NH6RJ5PLC", ["Q7W2MZ9X4KT8VB3NH6RJ5PLC"]),
    ("how-to-build-garden-walls-in-2024", []), ("test_decode_number_with_32bit_sign_bit", []), ("internationalisation2024", []),
])
def test_keys_of_one_letter_case(text, want):
    assert [text[a:b] for kind, a, b in secrets.find_secrets(text, re.compile("|".join(secrets.ALLOW))) if kind == "entropy"] == want
