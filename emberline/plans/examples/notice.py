"""Example UDF that reads a side file, for use with ``load_udf_from_file``."""


def with_notice(value: str, side_files: dict[str, bytes]) -> str:
    return f"{side_files['notice.txt'].decode()}: {value}"
