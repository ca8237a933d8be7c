"""Tests that training steps reuse their buffers."""

import tracemalloc

import numpy as np

from tickfold.kernels.network import Network, NetworkSettings


def test_epoch_reuses_hidden_activation_buffers():
    rng = np.random.default_rng(0)
    settings = NetworkSettings(hidden=(500,), activation="tanh")
    network = Network(settings, 2, 1, classifies=False)
    x = rng.normal(size=(599, 2))
    epochs = network.train(
        network.initial_weights(rng), x, x[:, :1], settings.initial_pace(), rng
    )
    first_loss = next(epochs)
    tracemalloc.start()
    second_loss, (_, peak_bytes) = next(epochs), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert second_loss < first_loss
    assert peak_bytes < 500 * settings.batch_size * 4
