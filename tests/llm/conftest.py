import os
import tempfile

import pytest

from medledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", "corpus-tests", {
        "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="corpus-tests-")})


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
