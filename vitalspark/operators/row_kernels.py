"""Executor-side NumPy kernels for the iterative solvers.

Every training row is held once, in a block ``(x, y, tags)``: the design matrix with a leading column of ones,
the labels, and whole numbers that say which runs (models) the row trains. A run names a tag and a value; it takes the
rows whose tag equals the value, or, with folds as tags, the rows whose tag differs from it. All runs of a pass
are served by matrix products over the same rows.

This module only imports NumPy and is shipped to the executors by value, so
tasks do not need the package installed.
"""

from __future__ import annotations

import numpy as np

#: Numbers that one array of a pass may hold.
ROOM = 1 << 21
#: The same where arrays should stay in the processor's cache.
NEAR = 1 << 17
#: Places of a stretch of updates at which gradients are taken.
PLACES = 12
#: Updates of a run up to which all are made one by one.
FEW_UPDATES = 50
#: Relative change of the weights on a stretch below which they are right, and corrections after which it is given up.
SETTLED, MOST_TRIES = 1e-11, 14
#: Difference between gradients and those interpolated from half of the places, as a change of weights, up to which a stretch is accepted.
ROUGH = 1e-5


def pack(rows):
    """Rows ``(y, tags, x1..xd)`` to one block."""
    y = np.array([r[0] for r in rows], dtype=float)
    tags = np.array([r[1] for r in rows], dtype=np.int64).reshape(len(rows), -1)
    x = np.array([r[2:] for r in rows], dtype=float).reshape(len(rows), -1)
    return np.concatenate([np.ones((len(rows), 1)), x], axis=1), y, tags


def to_blocks(rows_per_block):
    def fn(it):
        buf = []
        for row in it:
            buf.append(row)
            if len(buf) >= rows_per_block:
                yield pack(buf)
                buf = []
        if buf:
            yield pack(buf)
    return fn


def add(a, b):
    """Sum two partial results (arrays or tuples of arrays)."""
    if isinstance(a, tuple):
        return tuple(x + y for x, y in zip(a, b))
    return a + b


def partial_sum(fn, params):
    """A task that adds up ``fn(block, *params)`` over the blocks of its partition, and names the partition."""
    def run(index, blocks):
        total = None
        for block in blocks:
            part = fn(block, *params)
            total = part if total is None else add(total, part)
        return [] if total is None else [(index, total)]
    return run


def in_order(found):
    """Add up (place, sum) pairs in the order of places."""
    total = None
    for _, part in sorted(found, key=lambda x: x[0]):
        total = part if total is None else add(total, part)
    return total


def _chunks(block, columns, room=ROOM):
    x, y, tags = block
    step = max(16, room // max(1, columns))
    for i in range(0, len(y), step):
        yield x[i:i + step], y[i:i + step], tags[i:i + step]


def members(tags, runs):
    """Which rows train which run, as ones and zeros; ``runs`` has a row (tag, value, whether it must be equal) for each."""
    if not tags.shape[1]:
        return np.ones((len(tags), len(runs)))
    return ((tags[:, runs[:, 0]] == runs[:, 1]) == runs[:, 2].astype(bool)).astype(float)


def count_rows(block, runs):
    """How many rows each run has, in all and of class 1."""
    found = members(block[2], runs)
    return np.stack([found.sum(axis=0), block[1] @ found])


def sigmoid(z):
    e = np.exp(-np.abs(z))
    return np.where(z >= 0, 1.0 / (1.0 + e), e / (1.0 + e))


def path_terms(block, single, single_runs, points, runs):
    """Gradients of the logistic loss, summed over the block's rows.

    ``single`` has one point for each of ``single_runs``; ``points`` has several for each of ``runs``, for which the Hessian at the middle point comes on top.
    """
    width, places = block[0].shape[1], points.shape[1]
    one, many = np.zeros(single.shape), np.zeros((len(runs) * places, width))
    hess = np.zeros((len(runs), width * width))
    flat = points.reshape(-1, width)
    for x, y, tags in _chunks(block, max(1, len(single), len(flat)), NEAR):
        if len(single):
            left = _residual(x, y, single)
            if tags.shape[1]:
                left *= members(tags, single_runs)
            one += left.T @ x
        if len(flat):
            found = members(tags, runs)
            left = _residual(x, y, flat)
            value = left[:, places // 2::places] + y[:, None]
            left.reshape(len(x), len(runs), places)[...] *= found[:, :, None]
            many += left.T @ x
            slope = value * (1 - value) * found
            if len(runs) > width:
                hess += slope.T @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            else:
                for i in range(len(runs)):
                    hess[i] += ((x * slope[:, i, None]).T @ x).ravel()
    return one, many.reshape(points.shape), hess.reshape(len(runs), width, width)


def _residual(x, y, weights):
    """The logistic function at each of the weights, less the labels."""
    z = x @ -weights.T
    with np.errstate(over="ignore"):
        np.exp(z, out=z)
    z += 1.0
    np.reciprocal(z, out=z)
    z -= y[:, None]
    return z


def stretch(span):
    """The updates of a stretch at which gradients are taken, and the matrix that interpolates them to all of its updates."""
    at = np.arange(span) if span <= PLACES else np.unique(np.round((span - 1) * (1 - np.cos(np.pi * np.arange(PLACES) / (PLACES - 1))) / 2).astype(int))
    apart = (at[:, None] - at) * (4.0 / span)
    np.fill_diagonal(apart, 1.0)
    gap = np.arange(span)[:, None] - at
    share = 1.0 / apart.prod(axis=1) / np.where(gap == 0, 0.5, gap)
    share /= share.sum(axis=1, keepdims=True)
    share[at] = np.eye(len(at))
    spare = PLACES - len(at)
    return np.append(at, np.full(spare, at[-1])), np.pad(share, ((0, 0), (0, spare)))


def follow(start, hess, rest, rules, mask):
    """All weights on the way from ``start`` if the gradient at w is ``hess`` w plus the update's ``rest``."""
    pace = (rules[:, 1] / rules[:, 0])[:, None] * mask
    turn = np.eye(start.shape[1]) - pace[:, :, None] * (hess + rules[:, 2, None, None] * np.eye(start.shape[1]))
    push = pace[:, None] * rest
    path = np.empty((rest.shape[1] + 1, *start.shape))
    path[0] = start
    with np.errstate(over="ignore", invalid="ignore"):
        for i in range(rest.shape[1]):
            path[i + 1] = np.matmul(turn, path[i][:, :, None])[:, :, 0] - push[:, i]
    return path.transpose(1, 0, 2)


def descend(evaluate, mask, rules, lead=0):
    """Gradient descent of several runs: their weights, updates made, and whether the norm test stopped them.

    ``rules`` has for each run its rows, step, decay, tolerance and most updates. ``evaluate(single runs, their weights, runs, their points)``
    returns what ``path_terms`` does. A run makes ``lead`` updates one by one. Then it takes stretches of many updates: their way is guessed, the gradient
    is taken at a few places of it, and the way is corrected until it stays. Where that fails, updates are made one by one again.
    """
    n_runs, width = mask.shape
    weights, left, stopped = np.zeros(mask.shape), rules[:, 4].astype(int), np.zeros(n_runs, dtype=bool)
    # A short descent takes no more passes one by one than in stretches.
    alone, fails, tries = np.where(left <= FEW_UPDATES, left, lead), np.zeros(n_runs, dtype=int), np.zeros(n_runs, dtype=int)
    first = PLACES if not lead else 16 * PLACES
    span, points = np.full(n_runs, first), np.zeros((n_runs, PLACES, width))
    known = {}
    while True:
        going = ~stopped & (left > 0)
        if not going.any():
            return weights, rules[:, 4].astype(int) - left, stopped
        one, many = np.flatnonzero(going & (alone > 0)), np.flatnonzero(going & (alone <= 0))
        span[many] = np.minimum(span[many], left[many])
        grad, grads, hess = evaluate(one, weights[one], many, points[many])
        if len(one):
            update = (rules[one, 1] / rules[one, 0])[:, None] * (grad + rules[one, 2, None] * weights[one]) * mask[one]
            weights[one] -= update
            left[one] -= 1
            alone[one] -= 1
            stopped[one] = np.sqrt((update * update).sum(axis=1)) < rules[one, 3]
            points[one] = weights[one, None]
        for size in np.unique(span[many]):
            here = np.flatnonzero(span[many] == size)
            runs = many[here]
            at, share = known[size] if size in known else known.setdefault(size, stretch(size))
            rest = share @ (grads[here] - points[runs] @ hess[here])
            path = follow(weights[runs], hess[here], rest, rules[runs], mask[runs])
            with np.errstate(over="ignore", invalid="ignore"):
                off = np.abs(path[:, at] - points[runs]).max(axis=(1, 2)) / (1 + np.abs(path).max(axis=(1, 2)))
            tries[runs] += 1
            # Half of the places must tell nearly the same of the gradient as all of them, or the stretch is too long for them.
            rough = np.zeros(len(runs)) if size <= PLACES else _roughness(at, grads[here]) * rules[runs, 1] / rules[runs, 0]
            settled = off < SETTLED
            good = settled & (rough < ROUGH)
            bad = ~good & (settled | ~(off < 1e3) | (tries[runs] >= MOST_TRIES))
            points[runs] = path[:, at]
            for j in np.flatnonzero(good):
                r = runs[j]
                norms = np.sqrt((np.diff(path[j], axis=0) ** 2).sum(axis=1))
                ends = np.flatnonzero(norms < rules[r, 3])
                made = int(ends[0]) + 1 if len(ends) else int(size)
                weights[r], stopped[r] = path[j, made], len(ends) > 0
                left[r] -= made
            span[runs[good]] = np.where(tries[runs[good]] <= 7, 2 * size, size)
            fails[runs[good]] = 0
            for wide in np.unique(np.minimum(span[runs[good]], np.maximum(left[runs[good]], 1))):
                ahead = good & (np.minimum(span[runs], np.maximum(left[runs], 1)) == wide)
                at, _ = known[wide] if wide in known else known.setdefault(wide, stretch(wide))
                guess = follow(weights[runs[ahead]], hess[here][ahead], np.repeat(rest[ahead, -1:], wide, axis=1), rules[runs[ahead]], mask[runs[ahead]])
                points[runs[ahead]] = guess[:, at]
            lost = runs[bad]
            short = span[lost] <= first
            fails[lost] += short
            alone[lost] = np.where(short, 32 << np.minimum(fails[lost], 12), 0)
            span[lost] = np.maximum(span[lost] // 4, first)
            points[lost] = weights[lost, None]
            tries[runs[good | bad]] = 0


def _roughness(at, grads):
    """How far gradients at every other place are from what the places between them tell."""
    at = np.unique(at)
    some, others = at[::2], at[1::2]
    apart = (some[:, None] - some) * (4.0 / at[-1])
    np.fill_diagonal(apart, 1.0)
    share = 1.0 / apart.prod(axis=1) / (others[:, None] - some)
    share /= share.sum(axis=1, keepdims=True)
    return np.abs(share @ grads[:, :len(at):2] - grads[:, 1:len(at):2]).max(axis=(1, 2))


def logistic_curvature(block, weights, runs):
    """Loss, gradient and Hessian of the logistic loss of each run."""
    width = block[0].shape[1]
    loss, grad, hess = np.zeros(len(runs)), np.zeros((len(runs), width)), np.zeros((len(runs), width * width))
    for x, y, tags in _chunks(block, max(len(runs), width * width)):
        found = members(tags, runs)
        z = x @ weights.T
        value = sigmoid(z)
        loss += ((np.logaddexp(0, z) - y[:, None] * z) * found).sum(axis=0)
        grad += ((value - y[:, None]) * found).T @ x
        hess += (value * (1 - value) * found).T @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    return loss, grad, hess.reshape(len(runs), width, width)


def newton_update(r, theta, delta, mu, active, converged, objective, mask, penal,
                  loss, grad, hess, steps, full_steps, mu_end):
    """Line search and next Newton direction for run ``r`` after a hinge pass, whose sums for it are ``loss[r]``, ``grad[r]``, ``hess[r]`` (in place)."""
    width = theta.shape[1]
    points = theta[r] + steps[:, None] * delta[r]
    values = 0.5 * np.sum(penal[r] * points ** 2, axis=1) + loss[r]
    slope = float((grad[r][0] + penal[r] * theta[r]) @ delta[r])
    ok = [i for i in range(1, len(steps)) if values[i] <= values[0] + 1e-4 * steps[i] * slope]
    pick = ok[0] if ok else 0
    theta[r] = points[pick]
    objective[r] = values[pick]
    if pick >= full_steps:
        # A short step: curvature is evaluated there on the next pass.
        delta[r] = 0.0
        return
    g = (grad[r][pick] + penal[r] * theta[r]) * mask[r]
    h = hess[r][pick] + np.diag(penal[r])
    live = mask[r] > 0
    h_live = h[np.ix_(live, live)] + 1e-12 * np.eye(int(live.sum()))
    step = np.zeros(width)
    step[live] = -np.linalg.lstsq(h_live, g[live], rcond=None)[0]
    # A flat direction (no row near the margin) must not send the step to infinity.
    limit = 10.0 * (1.0 + float(np.linalg.norm(theta[r])))
    size = float(np.linalg.norm(step))
    if size > limit:
        step *= limit / size
    decrement = float(-g @ step)
    if decrement <= 1e-13 * max(1.0, abs(objective[r])) or (not ok and delta[r].any()):
        delta[r] = 0.0
        if mu[r] <= mu_end:
            active[r] = False
            converged[r] = True
        else:
            mu[r] = max(mu[r] * 0.1, mu_end)
        return
    delta[r] = step


def hinge_pass(block, theta, delta, mu, steps, runs, c, full_steps):
    """Smoothed-hinge sums at ``theta + a * delta`` for every step ``a``.

    Returns (loss, grad, hess) with shapes (A, R), (F, R, D), (F, R, D, D): the
    smoothed hinge loss at all A candidate steps, and its gradient and Hessian
    at the first F of them, summed over the block's rows of each run.
    """
    n_runs, width = theta.shape
    loss = np.zeros((len(steps), n_runs))
    grad = np.zeros((full_steps, n_runs, width))
    hess = np.zeros((full_steps, n_runs, width * width))
    for x, y, tags in _chunks(block, max(n_runs, width * width)):
        found = members(tags, runs) * c
        sign = np.where(y > 0.5, 1.0, -1.0)[:, None]
        base, move = sign * (x @ theta.T), sign * (x @ delta.T)
        squares = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        for i, a in enumerate(steps):
            gap = np.maximum(1.0 - (base + a * move), 0.0)
            inner = np.minimum(gap, mu)  # the loss is inner (gap - inner / 2) / mu: a parabola below mu, a line above
            loss[i] += np.einsum("ij,ij->j", inner * (gap - 0.5 * inner), found) / mu
            if i < full_steps:
                grad[i] += (inner * found * -sign / mu).T @ x
                hess[i] += (found * ((gap > 0) & (gap < mu)) / mu).T @ squares
    return loss, grad, hess.reshape(full_steps, n_runs, width, width)


def descend_whole(x, y, mask, rules):
    """All updates of runs that share the given rows."""
    block, runs = (x, y, np.zeros((len(y), 0), dtype=np.int64)), np.zeros((len(mask), 3), dtype=np.int64)
    # Rows are at hand here, so single updates are cheap, and only long stretches are worth their corrections.
    weights, made, stopped = descend(lambda one, at, many, points: path_terms(block, at, runs[one], points, runs[many]), mask, rules, lead=200)
    return np.column_stack([weights, made, stopped])


def newton_whole(x, y, mask, c, start, end, most):
    """The smoothed-hinge minimum of runs that share the given rows, by Newton steps as far as they lower it: weights, objective, and whether it was reached."""
    sign = np.where(y > 0.5, 1.0, -1.0)
    found = np.zeros((len(mask), mask.shape[1] + 2))
    for i, live in enumerate(mask > 0):
        found[i, np.append(np.flatnonzero(live), [-2, -1])] = _newton(x[:, live] * sign[:, None], c, start, end, most)
    return found


def _newton(x, c, mu, end, most):
    """One run; ``x`` has the rows times their sign."""
    width = x.shape[1]
    penal = np.append(0.0, np.ones(width - 1))
    theta, delta = np.zeros(width), np.zeros(width)
    margin = np.zeros(len(x))

    def value(at, margins):
        gap = np.maximum(1.0 - margins, 0.0)
        inner = np.minimum(gap, mu)
        return 0.5 * (penal * at * at).sum() + c * (inner @ (gap - 0.5 * inner)) / mu

    def slopes():
        near = np.flatnonzero(margin < 1.0)
        inner = np.minimum(1.0 - margin[near], mu)
        bent = near[inner < mu]
        return penal * theta - (c / mu) * (inner @ x[near]), np.diag(penal) + (c / mu) * (x[bent].T @ x[bent])

    def lowest(move):
        """How far to go along ``delta``: the objective is convex there, so its slope is bracketed and brought to zero."""
        def slope(a):
            inner = np.clip(1.0 - margin - a * move, 0.0, mu)
            return (penal * (theta + a * delta)) @ delta - (c / mu) * (inner @ move)

        low, high, at_low, at_high = 0.0, 1.0, grad @ delta, slope(1.0)
        while at_high < 0 and high < 1024:
            low, high, at_low = high, 2 * high, at_high
            at_high = slope(high)
        for i in range(60):
            if at_high <= 0 or high - low <= 1e-12 * high:
                return high
            a = low + (high - low) * (0.5 if i % 3 == 2 else at_low / (at_low - at_high))
            at = slope(a)
            if abs(at) <= 1e-3 * abs(grad @ delta):
                return a
            if at < 0:
                low, at_low = a, at
            else:
                high, at_high = a, at
        return high

    best, idle = value(theta, margin), 0
    grad, hess = slopes()
    for _ in range(most):
        moved, tried = False, delta.any()
        if tried:
            to = theta + lowest(x @ delta) * delta
            now, there = best, x @ to
            best = value(to, there)
            moved = best < now
            if moved:
                theta, margin = to, there
                grad, hess = slopes()
            else:
                best = now
            # Over many rows, the objective's own rounding can be more than a step still gains.
            idle = idle + 1 if now - best <= 1e-13 * max(1.0, abs(best)) else 0
        step = -np.linalg.lstsq(hess + 1e-12 * np.eye(width), grad, rcond=None)[0]
        limit, size = 10.0 * (1.0 + np.linalg.norm(theta)), np.linalg.norm(step)
        step = step * min(1.0, limit / size) if size else step
        if -grad @ step <= 1e-13 * max(1.0, abs(best)) or (tried and not moved) or idle >= 5:
            if mu <= end:
                return np.append(theta, [best, 1.0])
            mu, delta, idle = max(mu * 0.1, end), np.zeros(width), 0
            best = value(theta, margin)
            grad, hess = slopes()
        else:
            delta = step
    return np.append(theta, [best, 0.0])
