"""Storage for quantized vectors and the codebooks needed to decode them."""

import json
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from termtide.folder import Folder
from termtide.llm.vector_codes import Codebooks

CODEBOOKS, CODES = "codebooks.json", "codes"


class CodeStore:
    """A directory of immutable codebooks and named batches of codes. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing store. Raise ``ValueError`` if the codebooks don't match their checksum."""
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        stored = json.loads(self._folder.read(CODEBOOKS))
        self.codebooks = Codebooks(
            np.array(stored["entries"], np.int64).reshape(stored["shape"]),
            stored["scale"],
        )
        if self.codebooks.sha256 != stored["sha256"]:
            raise ValueError(f"The codebooks in {path} are damaged.")

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, codebooks: Codebooks
    ) -> "CodeStore":
        """Create a store, or open an existing one with identical codebooks.

        If the existing codebooks differ, raise ``FileExistsError`` and leave the store unchanged.
        """
        folder = Folder(spark, path)
        entries = codebooks.entries
        metadata = {
            "scale": codebooks.scale,
            "shape": entries.shape,
            "sha256": codebooks.sha256,
        }
        content = json.dumps({**metadata, "entries": entries.ravel().tolist()}).encode()
        if not folder.exists(CODEBOOKS):
            folder.write(CODEBOOKS, content)
        elif folder.read(CODEBOOKS) != content:
            raise FileExistsError(f"{path} holds the codes of other codebooks.")
        return cls(spark, path)

    def add(self, vectors: DataFrame, batch_name: str) -> None:
        """Write the output of ``Codebooks.encode`` without the ``embedding`` column, unless the batch already exists.

        The write is atomic and idempotent, so an interrupted run can safely be retried.
        """
        if not batch_name.replace("-", "").isalnum():
            raise ValueError(
                "The name of a batch consists of letters, digits and hyphens."
            )
        if not self._folder.exists(f"{CODES}/{batch_name}"):
            staging_dir = f"_writing/{uuid.uuid4().hex}"
            self.codebooks.encode(vectors).drop("embedding").write.parquet(
                f"{self._path}/{staging_dir}"
            )
            self._folder.move(staging_dir, f"{CODES}/{batch_name}")

    def codes(self) -> DataFrame:
        """Read all batches with schema merging, filling missing columns with null. At least one batch must exist."""
        return self._spark.read.parquet(
            f"{self._path}/{CODES}", recursiveFileLookup=True, mergeSchema=True
        )

    def vectors(self) -> DataFrame:
        """Return the stored rows with each code decoded into an ``embedding``."""
        return self.codebooks.decode(self.codes(), "embedding")
