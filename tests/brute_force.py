"""Naive NumPy reference implementations of the models, based on their textbook definitions."""

import numpy as np

from churnspan.schemas import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, VELOCITY


def design_matrix(rows):
    """Return the predictor names and design matrix for mart rows, with NaN for missing ages."""
    median = np.median([row[VELOCITY] for row in rows if row[VELOCITY] != 999])
    columns = {
        name: np.array([row[name] for row in rows], float)
        for name in NUMERIC_PREDICTORS
    }
    columns[VELOCITY][columns[VELOCITY] == 999] = median
    for category in CATEGORICAL_PREDICTORS:
        for level in sorted({row[category] for row in rows} - {None})[1:]:
            columns[f"{category}_{level}"] = np.array(
                [row[category] == level for row in rows], float
            )
    return list(columns), np.column_stack(list(columns.values()))


def survival_labels(rows):
    return (
        np.array([row["tenure_days"] for row in rows]),
        np.array([row["is_churned"] for row in rows]) == 1,
    )


def count_pairs(tenure, churned, risk, weights=None):
    """Count concordant, tied and comparable pairs."""
    weights = np.ones(len(risk), int) if weights is None else weights
    counts = np.zeros(3, int)
    for i in np.flatnonzero(churned):
        comparable_weights = weights * (
            (tenure > tenure[i]) | (tenure == tenure[i]) & ~churned
        )
        pair_weights = weights[i] * comparable_weights
        counts += [
            pair_weights @ (risk < risk[i]),
            pair_weights @ (risk == risk[i]),
            pair_weights.sum(),
        ]
    return tuple(counts.tolist())


def c_index(rows, column):
    concordant, tied, comparable = count_pairs(
        *survival_labels(rows), np.array([row[column] for row in rows])
    )
    return (concordant + tied / 2) / comparable


def breslow_loss(tenure, churned, margin):
    return np.mean(
        [
            np.log(np.exp(margin[tenure >= tenure[i]]).sum()) - margin[i]
            for i in np.flatnonzero(churned)
        ]
    )


def efron_likelihood_terms(x, tenure, churned, coef):
    """Compute the Efron log-likelihood, gradient and information matrix, one churn event at a time."""
    hazard = np.exp(x @ coef)
    log_likelihood = (x @ coef)[churned].sum()
    gradient = x[churned].sum(axis=0)
    information = 0
    for day in np.unique(tenure[churned]):
        tied_events = churned & (tenure == day)
        for k in range(tied_events.sum()):
            weights = hazard * ((tenure >= day) - tied_events * k / tied_events.sum())
            mean = weights @ x / weights.sum()
            log_likelihood -= np.log(weights.sum())
            gradient = gradient - mean
            information = (
                information + ((x - mean).T * weights) @ (x - mean) / weights.sum()
            )
    return log_likelihood, gradient, information


def fit_ridge_cox(x, tenure, churned, penalty):
    """Return coefficients and standard errors on the original scale, and the unpenalised log-likelihood."""
    std_devs = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / std_devs
    ridge = len(x) * penalty * np.eye(x.shape[1])
    coef = np.zeros(x.shape[1])
    for _ in range(30):
        log_likelihood, gradient, information = efron_likelihood_terms(
            z, tenure, churned, coef
        )
        step = np.linalg.solve(information + ridge, gradient - ridge @ coef)
        coef = coef + step
        if np.abs(step).max() < 1e-12:
            break
    return (
        coef / std_devs,
        np.sqrt(np.diag(np.linalg.inv(information + ridge))) / std_devs,
        log_likelihood,
    )


def breslow_derivatives(tenure, churned, margin):
    risk = np.exp(margin)
    event_probs = np.array(
        [risk * (tenure >= day) / risk[tenure >= day].sum() for day in tenure[churned]]
    )
    return event_probs.sum(axis=0) - churned, (event_probs * (1 - event_probs)).sum(
        axis=0
    )


def boosted_margins(
    x, tenure, churned, n_trees, learning_rate, max_depth, min_child_weight
):
    """Return the margins of gradient-boosted trees trained with exact greedy split finding."""

    def grow_tree(node_mask, depth):
        def structure_score(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        best_gain, best_right = 1e-6, None
        for values in x.T if depth < max_depth else []:
            for missing_right in (True, False):
                for threshold in np.unique(values[~np.isnan(values)]):
                    right = node_mask & np.where(
                        np.isnan(values), missing_right, values >= threshold
                    )
                    left = node_mask & ~right
                    gain = (
                        structure_score(left)
                        + structure_score(right)
                        - structure_score(node_mask)
                    )
                    if (
                        min(hessian[left].sum(), hessian[right].sum())
                        >= min_child_weight
                        and gain > best_gain + 1e-9
                    ):
                        best_gain, best_right = gain, right
        if best_right is None:
            return (
                node_mask
                * -learning_rate
                * gradient[node_mask].sum()
                / (hessian[node_mask].sum() + 1)
            )
        return grow_tree(best_right, depth + 1) + grow_tree(
            node_mask & ~best_right, depth + 1
        )

    margin = np.zeros(len(x))
    for _ in range(n_trees):
        gradient, hessian = breslow_derivatives(tenure, churned, margin)
        margin = margin + grow_tree(np.ones(len(x), bool), 0)
    return margin


def walk_trees(nodes, feature_names, x):
    """Return the leaf node number and leaf value for each row in each tree."""
    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}
    n_trees = 1 + max(tree_no for tree_no, _ in nodes_by_id)
    row_nodes = np.ones((n_trees, len(x)), int)
    leaf_values = np.zeros((n_trees, len(x)))
    for (tree_no, node_no), node in sorted(nodes_by_id.items()):
        node_mask = row_nodes[tree_no] == node_no
        if node["is_leaf"]:
            leaf_values[tree_no, node_mask] = node["leaf_value"]
        else:
            values = x[node_mask, feature_names.index(node["feature"])]
            goes_right = np.where(
                np.isnan(values), not node["missing_left"], values >= node["threshold"]
            )
            row_nodes[tree_no, node_mask] = 2 * node_no + goes_right
    return row_nodes, leaf_values
