"""The modelled layer and the jobs assembled from the operators."""
