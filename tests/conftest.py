import os
import tempfile

import pytest

from shopframe.session import build_session

TABLES = ("product_docs", "order_docs", "user_docs", "upload_store", "http_requests", "upload_parts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shopframe-test-")
    s = build_session("local[8]", "shopframe-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": ckpt,
        "spark.shopframe.scryptN": "16",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
