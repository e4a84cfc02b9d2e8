"""Where the test tables lie."""

import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_dir(), name)
