"""Input and output paths of a deployment. Deployments can share a storage root, each under its own prefix."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


class MissingSettingError(ValueError):
    """Raised when a job is started without a required setting."""


@dataclass(frozen=True)
class Deployment:
    """Storage layout. ``root`` is the URI Spark uses, such as ``s3a://maps``; ``bucket`` is the bucket name in events."""

    root: str
    prefix: str
    bucket: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join(
            part for part in (self.root.rstrip("/"), self.prefix, *parts) if part
        )

    @property
    def subscriptions(self) -> str:
        return self.path("subs", "subscriptions.parquet")

    @property
    def landing_folder(self) -> str:
        return self.path("compare")

    @property
    def results(self) -> str:
        return self.path("intersects")

    def in_folder(self, path_col: str, folder: str) -> Column:
        """Check whether a path, in the format used by the upload log and events, is under this deployment's ``folder``."""
        if not self.bucket:
            raise MissingSettingError("The setting bucket is missing.")
        return col(path_col).startswith(f"s3://{self.bucket}/{self.prefix}/{folder}/")

    def is_submitted(self, path_col: str = "object_path") -> Column:
        """Check whether an upload was submitted for matching."""
        return self.in_folder(path_col, "compare")
