"""Text corpus preparation for language model training.

| Module | Purpose |
| --- | --- |
| `warc` | Write web archives and read them in parallel by byte range |
| `language` | Identify languages with bit-sliced Bloom filters |
| `quality_rules` | Filter low-quality text with a rule cascade ordered by rejections per unit cost |
| `quality_model` | Score quality with two co-trained classifiers |
| `fingerprints` | Fingerprint and compare texts using polynomial prefix hashes |
| `near_duplicates` | Cluster near-duplicates with circulant MinHash |
| `simhash` | Cluster near-duplicates with SimHash, using Golay-code join keys |
| `repeats` | Remove repeated passages using suffix arrays over a prefix-free parse |
| `mixing` | Mix sources according to target weights |
| `packing` | Pack token ids into fixed-length sequences |
| `token_files` | Store token ids in compact binary files |
| `hard_negatives` | Mine training triplets from embeddings with angle-based pruning |
| `prefix_trie` | Find prefixes shared between conversations |

`jobs` applies each module to a directory of tables. See `README.md` in this directory.
"""
