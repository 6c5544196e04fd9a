"""Result storage: tracking tables and scratch space in the cluster's shared checkpoint folder."""
