"""Naive reference implementations of the four models: dense matrices, one user at a time, all 50 positions.

No model code is shared with the library, which packs sequences, skips padding and never builds the
adjacency matrix, so these implementations provide an independent check of its results.
"""

import math
from collections import Counter
from functools import cached_property

import numpy as np

from reelrank.queries.preparation_sql import USER_SEQUENCES
from tests.support import run_sql

_erf = np.vectorize(math.erf)


def gelu(x):
    return x * (1 + _erf(x / math.sqrt(2))) / 2


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def softmax(x):
    exp_x = np.exp(x - x.max(axis=-1, keepdims=True))
    return exp_x / exp_x.sum(axis=-1, keepdims=True)


def encode_features(pdf, index_col, categorical_cols, drop_sparse):
    """Encode a pandas DataFrame as a dictionary mapping feature names to arrays."""
    features = {}
    for name in pdf.select_dtypes("number").columns.difference(
        [index_col, *categorical_cols]
    ):
        if not (drop_sparse and (pdf[name] == 0).mean() >= 0.95):
            column = pdf[name].fillna(0).to_numpy(float)
            features[name] = (
                (column - column.mean()) / column.std()
                if len(set(column)) > 2
                else column
            )
    for prefix, column in categorical_cols.items():
        features |= {
            f"{prefix}_{value}": (column == value).to_numpy(float)
            for value in set(column)
        }
    return features


class ReferenceModel:
    """NumPy reference model that indexes users and items by their position in ``user_ids`` and ``item_ids``."""

    def __init__(self, name, dataset_dir):
        self.name = name
        self.items, self.users, self.item_weights, self.user_weights = (
            run_sql(f"SELECT * FROM {table} ORDER BY 1", dataset_dir).to_pandas()
            for table in (
                "item_profiles",
                "user_profiles",
                "model_items",
                "model_users",
            )
        )
        self.item_ids = self.items.item_idx.tolist()
        self.user_ids = self.users.user_idx.tolist()
        self.layers = {
            row["name"]: row
            for row in run_sql("FROM model_layers", dataset_dir)
            .to_pandas()
            .to_dict("records")
        }
        self.special_outputs = run_sql(
            "FROM model_special_outputs", dataset_dir
        ).to_pylist()
        self.histories = {
            self.user_ids.index(row["user_idx"]): [
                self.item_ids.index(token - 1) for token in row["tokens"]
            ]
            for row in run_sql(USER_SEQUENCES, dataset_dir).to_pylist()
        }
        self.evaluated = {
            user: history
            for user, history in self.histories.items()
            if len(history) >= 3
        }

    def weight(self, layer):
        row = self.layers[f"{self.name}.{layer}"]
        return row["weight"].astype(float).reshape(row["shape"])

    def bias(self, layer):
        bias = self.layers[f"{self.name}.{layer}"]["bias"]
        return 0 if bias is None else bias.astype(float)

    def linear(self, layer, x):
        if isinstance(x, dict):
            zeros = np.zeros(len(next(iter(x.values()))))
            x = np.column_stack(
                [
                    x.get(name, zeros)
                    for name in self.layers[f"{self.name}.{layer}"]["input_names"]
                ]
            )
        return x @ self.weight(layer).T + self.bias(layer)

    def norm(self, layer, x, epsilon=1e-12):
        normalized = (x - x.mean(axis=-1, keepdims=True)) / np.sqrt(
            x.var(axis=-1, keepdims=True) + epsilon
        )
        return normalized * self.weight(layer) + self.bias(layer)

    def stored(self, table, suffix="vec"):
        return np.stack(table[f"{self.name}_{suffix}"]).astype(float)

    @cached_property
    def projected(self):
        language = self.items.original_language.fillna("").replace("", "unknown")
        return self.linear(
            "proj", encode_features(self.items, "item_idx", {"lang": language}, False)
        )

    @cached_property
    def content(self):
        if self.name == "lightgcn":
            return self.stored(self.item_weights) + self.norm(
                "proj_norm", self.projected, 1e-5
            )
        gate = 1 if self.name == "bert4rec" else sigmoid(self.weight("content_gate"))
        return self.stored(self.item_weights) + gate * self.projected

    @cached_property
    def profiles(self):
        categorical_cols = {
            name: self.users[name]
            for name in ("user_engagement_tier", "user_preferred_hour_bucket")
        }
        x = encode_features(self.users, "user_idx", categorical_cols, True)
        hidden = self.linear("user_fc2", gelu(self.linear("user_fc1", x)))
        return self.norm(
            "user_norm", hidden * sigmoid(self.linear("user_gate", x)), 1e-5
        )

    @cached_property
    def smoothed(self):
        """User and item embeddings, averaged over the graph propagation layers."""
        n_users = len(self.users)
        adjacency = np.zeros((n_users + len(self.items),) * 2)
        for user, history in self.evaluated.items():
            np.add.at(adjacency[user], n_users + np.array(history[:-2]), 1)
        adjacency += adjacency.T
        inv_sqrt_degree = 1 / np.sqrt(np.maximum(adjacency.sum(axis=1), 1))
        item_embeddings = (
            self.content if self.name == "lightgcn" else self.stored(self.item_weights)
        )
        layer_embeddings = [
            np.vstack([self.stored(self.user_weights), item_embeddings])
        ]
        for _ in range(3 if self.name == "lightgcn" else 2):
            layer_embeddings.append(
                (inv_sqrt_degree[:, None] * adjacency * inv_sqrt_degree)
                @ layer_embeddings[-1]
            )
        return np.split(np.mean(layer_embeddings, axis=0), [n_users])

    def _attention(self, block, x, attention_mask):
        query, key, value = (
            np.split(part, 4, axis=1)
            for part in np.split(self.linear(f"qkv_{block}", x), 3, axis=1)
        )
        heads = [
            softmax(np.where(attention_mask, q @ k.T / math.sqrt(q.shape[1]), -np.inf))
            @ v
            for q, k, v in zip(query, key, value)
        ]
        return self.linear(f"attn_out_{block}", np.hstack(heads))

    def _feed_forward(self, block, x):
        return self.linear(f"fc2_{block}", gelu(self.linear(f"fc1_{block}", x)))

    def _transformer(self, user, items):
        special_embeddings = self.weight("special")
        non_padding = np.arange(50) >= 50 - len(items)
        token_embeddings = [special_embeddings[0]] * (50 - len(items)) + [
            special_embeddings[1] if item is None else self.content[item]
            for item in items
        ]
        x = (
            self.norm("in_norm", np.array(token_embeddings) + self.weight("position"))
            + self.profiles[user]
        )
        for block in range(2):
            if self.name == "bert4rec":
                x = self.norm(
                    f"attn_norm_{block}",
                    x + self._attention(block, x, non_padding[None, :]),
                )
                x = self.norm(f"ffn_norm_{block}", x + self._feed_forward(block, x))
            else:
                x = x + self._attention(
                    block, self.norm(f"attn_norm_{block}", x), np.tri(50, dtype=bool)
                )
                x = (
                    x + self._feed_forward(block, self.norm(f"ffn_norm_{block}", x))
                ) * non_padding[:, None]
        return gelu(self.linear("head", x)) if self.name == "bert4rec" else x

    def _recurrent(self, user, items):
        inputs = (
            self.content[items]
            + sigmoid(self.weight("graph_gate")) * self.smoothed[1][items]
            + self.profiles[user]
        )
        x = np.vstack([np.zeros((50 - len(items), inputs.shape[1])), inputs])
        for block in range(2):
            state = np.zeros(x.shape[1])
            weight = self.weight(f"hh_{block}")
            bias = self.bias(f"hh_{block}")
            for step, input_projection in enumerate(self.linear(f"ih_{block}", x)):
                i_r, i_z, i_n = input_projection.reshape(3, -1)
                h_r, h_z, h_n = (weight @ state + bias).reshape(3, -1)
                update_gate = sigmoid(i_z + h_z)
                x[step] = state = (1 - update_gate) * np.tanh(
                    i_n + sigmoid(i_r + h_r) * h_n
                ) + update_gate * state
        return x

    def outputs(self, user, items):
        """Return the query vector for each of the last 50 ``items``, where None denotes the MASK token."""
        items = items[-50:]
        network = self._recurrent if self.name == "gru" else self._transformer
        return self.norm("out_norm", network(user, items)[-len(items) :])

    def query(self, user, history):
        if self.name == "lightgcn":
            return self.smoothed[0][user] + self.profiles[user]
        return self.outputs(
            user, [*history, None] if self.name == "bert4rec" else history
        )[-1]

    @cached_property
    def _output_layer(self):
        if self.name == "bert4rec":
            return self.stored(self.item_weights, "out"), self.stored(
                self.item_weights, "bias"
            )
        return (
            self.smoothed[1]
            if self.name == "lightgcn"
            else self.stored(self.item_weights)
        ), 0

    def scores(self, query):
        vectors, bias = self._output_layer
        return (vectors * query).sum(axis=1) + bias

    def ranking(self, user, history):
        """Return item indices ranked by descending score, with seen items last, and the per-item scores."""
        scores = self.scores(self.query(user, history))
        seen = np.isin(np.arange(len(self.items)), history)
        return np.lexsort((np.where(seen, 0, -scores), seen)).tolist(), scores

    def ranks(self):
        return [
            (
                self.user_ids[user],
                split,
                self.item_ids[history[-offset]],
                history[-offset] in history[:-offset],
                self.ranking(user, history[:-offset])[0].index(history[-offset]) + 1,
            )
            for user, history in self.evaluated.items()
            for split, offset in (("validation", 2), ("test", 1))
        ]

    def recommendations(self):
        rows = []
        for user, history in self.histories.items():
            ranked_items, scores = self.ranking(user, history)
            unseen = ranked_items[: len(ranked_items) - len(set(history))]
            for rank, (item, prob) in enumerate(
                zip(unseen[:10], softmax(scores[unseen]) if unseen else []), start=1
            ):
                rows.append(
                    (
                        self.user_ids[user],
                        rank,
                        self.item_ids[item],
                        self.items.item_id[item],
                        scores[item],
                        prob,
                    )
                )
        return rows

    def neighbours(self, vectors):
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit_vectors = vectors / np.where(norms, norms, 1)
        rows = []
        for item, similarities in enumerate(
            np.round(unit_vectors @ unit_vectors.T, 12)
        ):
            nearest = [
                other
                for other in np.argsort(-similarities, kind="stable")[:11]
                if other != item
            ][:10]
            rows += [
                (
                    self.item_ids[item],
                    rank,
                    self.item_ids[other],
                    self.items.item_id[other],
                    similarities[other],
                )
                for rank, other in enumerate(nearest, start=1)
            ]
        return rows

    def cross_entropy(self, labelled_queries):
        """Return the label count, total weight and weighted mean cross-entropy of (query, label) pairs."""
        click_counts = Counter(
            item for history in self.histories.values() for item in history
        )
        terms = []
        for query, label in labelled_queries:
            if self.name == "bert4rec":
                special_logits = [
                    row["bert4rec_out"] @ query + row["bert4rec_bias"]
                    for row in self.special_outputs
                ]
            else:
                special_logits = [self.weight("special")[0] @ query]
            terms.append(
                (
                    click_counts[label] ** -0.5,
                    -math.log(
                        softmax(np.r_[self.scores(query), special_logits])[label]
                    ),
                )
            )
        weights, losses = np.array(terms).T
        return len(terms), weights.sum(), weights @ losses / weights.sum()

    def next_item_loss(self):
        train_histories = {
            user: history[:-2]
            for user, history in self.evaluated.items()
            if len(history) > 3
        }
        return self.cross_entropy(
            pair
            for user, train in train_histories.items()
            for pair in zip(self.outputs(user, train[:-1]), train[1:][-50:])
        )
