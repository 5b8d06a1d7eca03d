"""Progress checkpoints for long-running builds, so that a restart skips completed work."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillcast.sources import files


class BuildLog:
    """A progress log that resumes the latest build in a folder if it is incomplete, or starts a new one."""

    def __init__(self, spark: SparkSession, folder: str):
        build_number = max(map(int, files.list_names(spark, folder)), default=1)
        if files.is_write_complete(spark, files.join_path(folder, str(build_number))):
            build_number += 1
        self.spark = spark
        self.folder = files.join_path(folder, str(build_number))

    def done(self) -> list[str]:
        entry_paths = (
            files.join_path(self.folder, name)
            for name in files.list_names(self.spark, self.folder)
        )
        return [
            part
            for path in entry_paths
            for part in files.read_text(self.spark, path).splitlines()
        ]

    def record(self, parts: Sequence[str]) -> None:
        entry_number = len(files.list_names(self.spark, self.folder)) + 1
        files.publish_text(
            self.spark, self.folder, f"{entry_number}.txt", "\n".join(parts)
        )

    def finish(self) -> None:
        files.publish_text(self.spark, self.folder, "_SUCCESS", "")
