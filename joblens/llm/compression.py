"""Measure the similarity between texts and a zstandard dictionary by compressed size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard


class Compressors:
    """One compressor per dictionary, all sharing the same ``zstd_params``.

    In a long text, matches against the text itself soon outweigh dictionary matches. Each text is therefore split
    into evenly sized windows of at most ``window_bytes``, which are compressed independently.
    """

    def __init__(
        self,
        dictionaries: Sequence[bytes],
        dictionary_type: int,
        window_bytes: int,
        **zstd_params: int,
    ):
        self._window_bytes = window_bytes
        self._compressors = []
        frame_params = {
            "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
            "write_content_size": 0,
            "write_dict_id": 0,
        }
        for content in dictionaries:
            window_log = max((len(content) + window_bytes).bit_length(), 10)
            size_params = {
                "window_log": window_log,
                "chain_log": window_log,
                "hash_log": min(window_log + 1, 17),
            }
            parameters = zstandard.ZstdCompressionParameters(
                **size_params, **frame_params, **zstd_params
            )
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=dictionary_type
            )
            dictionary.precompute_compress(compression_params=parameters)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )

    def sizes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return compressed sizes in bytes, with shape (texts, dictionaries). Empty texts have size 0."""
        sizes = np.zeros((len(texts), len(self._compressors)))
        windows_per_text = [
            split_into_windows(text, self._window_bytes) for text in texts
        ]
        for i, compressor in enumerate(self._compressors):
            sizes[:, i] = [
                sum(map(len, map(compressor.compress, windows)))
                for windows in windows_per_text
            ]
        return sizes


def split_into_windows(text: bytes, window_bytes: int) -> list[bytes]:
    """Split ``text`` into evenly sized windows of at most ``window_bytes``."""
    num_windows = -(-len(text) // window_bytes)
    return [
        text[len(text) * i // num_windows : len(text) * (i + 1) // num_windows]
        for i in range(num_windows)
    ]
