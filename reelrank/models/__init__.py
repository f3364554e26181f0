"""The four recommender models: saved weights, network computations, and the Spark jobs that apply them."""
