"""Statistical workload models. Predictive models are trained on earlier days and applied to the last day."""
