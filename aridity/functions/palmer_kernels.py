"""Sequential kernels of the Palmer family, on one series' NumPy arrays.

These run inside :func:`aridity.operators.series.apply_series`; everything that is an
aggregate (CAFEC coefficients, K, percentiles, duration-factor regressions) stays in
Spark.
"""

from __future__ import annotations

import numpy as np

# Palmer's fixed duration factors: X_t = (B·X_{t-1} + Z_t) / (M + B), i.e. 0.897 X + Z/3.
PALMER_M = 0.309
PALMER_B = 2.691
# Z needed in the spell's direction to keep a spell going, and the X that starts one.
PALMER_U = 0.15
PALMER_START = 1.0
# Below this |X3| an established spell counts as over.
SPELL_FLOOR = 0.5


def water_balance(p: np.ndarray, pet: np.ndarray, awc: float) -> dict[str, np.ndarray]:
    """Two-layer monthly soil account in inches; soil starts full.

    Returns et, pr, r, ro, pro, l, pl. A month with missing P or PET gives NaN and
    leaves the soil as it was; a missing or non-positive capacity gives all NaN.
    """
    n = len(p)
    out = {k: np.full(n, np.nan) for k in ("et", "pr", "r", "ro", "pro", "l", "pl")}
    if awc is None or not np.isfinite(awc) or awc <= 0:
        return out
    cap_s = min(1.0, awc)
    cap_u = awc - cap_s
    ss, su = cap_s, cap_u
    for t in range(n):
        pt, et_pot = p[t], pet[t]
        if not (np.isfinite(pt) and np.isfinite(et_pot)):
            continue
        pro = ss + su
        pr = awc - pro
        pl = et_pot if ss >= et_pot else ss + min(su, (et_pot - ss) * su / awc)
        if pt >= et_pot:
            excess = pt - et_pot
            rs = min(cap_s - ss, excess)
            ss += rs
            excess -= rs
            ru = min(cap_u - su, excess)
            su += ru
            excess -= ru
            et, r, ro, loss = et_pot, rs + ru, excess, 0.0
        else:
            d = et_pot - pt
            ls = min(ss, d)
            lu = min(su, (d - ls) * su / awc)
            ss -= ls
            su -= lu
            loss = ls + lu
            et, r, ro = pt + loss, 0.0, 0.0
        for k, v in (("et", et), ("pr", pr), ("r", r), ("ro", ro), ("pro", pro), ("l", loss),
                     ("pl", pl)):
            out[k][t] = v
    return out


def spells(z: np.ndarray, m_wet: float = PALMER_M, b_wet: float = PALMER_B,
           m_dry: float = PALMER_M, b_dry: float = PALMER_B, u_wet: float = PALMER_U,
           u_dry: float = PALMER_U, start: float = PALMER_START) -> dict[str, np.ndarray]:
    """Palmer wet/dry spell tracking with backtracking over the moisture anomaly Z.

    Returns pdsi, phdi, pmdi and the state x1, x2, x3, pe per month. With the default
    factors this is the PDSI recursion X = 0.897·X + Z/3; passing a series' own duration
    factors (and half of each m as u, start = 0.5) gives the self-calibrated recursion. Once a
    spell has ended, its months of abatement get the index of the new side. A missing Z
    gives NaN and keeps the state.
    """
    n = len(z)
    pdsi = np.full(n, np.nan)
    x1s, x2s, x3s, pes = (np.full(n, np.nan) for _ in range(4))
    v = pe = x1 = x2 = x3 = 0.0
    pending: list[int] = []

    def step(x: float, zt: float, wet: bool) -> float:
        m, b = (m_wet, b_wet) if wet else (m_dry, b_dry)
        return (b * x + zt) / (m + b)

    def settle(wet: bool) -> None:
        side = wet
        for k in reversed(pending):
            val = x1s[k] if side else x2s[k]
            if val == 0:
                side = not side
                val = x1s[k] if side else x2s[k]
            pdsi[k] = val
        pending.clear()

    for t in range(n):
        zt = z[t]
        if not np.isfinite(zt):
            continue
        mode = "abate"
        if pe in (0.0, 100.0):
            if abs(x3) <= SPELL_FLOOR:
                v = pe = x3 = 0.0
                mode = "choose"
            elif (x3 > 0 and zt >= u_wet) or (x3 < 0 and zt <= -u_dry):
                mode = "intensify"
        if mode == "abate":
            s = 1.0 if x3 > 0 else -1.0
            m, b = (m_wet, b_wet) if s > 0 else (m_dry, b_dry)
            u = u_wet if s > 0 else u_dry
            v_new = zt - s * u + s * min(s * v, 0.0)
            if s * v_new >= 0:
                mode = "intensify"
            else:
                ze = s * (m + b) / 2.0 - b * x3
                q = ze if pe == 100.0 else ze + v
                pe = 100.0 * v_new / q if q != 0 else 100.0
                v = v_new
                if pe >= 100.0:
                    pe, x3 = 100.0, 0.0
                else:
                    pe = max(pe, 0.0)
                    x3 = step(x3, zt, s > 0)
                mode = "choose"
        if mode == "intensify":
            v = pe = x1 = x2 = 0.0
            x3 = step(x3, zt, x3 > 0)
            x1s[t], x2s[t], x3s[t], pes[t] = x1, x2, x3, pe
            pdsi[t] = x3
            pending.clear()  # the spell goes on, so its months keep X3
            continue
        x1 = max(0.0, step(x1, zt, True))
        x2 = min(0.0, step(x2, zt, False))
        decided = True
        if x3 != 0:
            pdsi[t] = x3  # for now: the spell may turn out to have ended
            decided = False
        elif x1 >= start:
            x3, x1, wet = x1, 0.0, True
            pdsi[t] = x3
        elif x2 <= -start:
            x3, x2, wet = x2, 0.0, False
            pdsi[t] = x3
        elif x1 == 0:
            pdsi[t], wet = x2, False
        elif x2 == 0:
            pdsi[t], wet = x1, True
        else:
            decided = False
        x1s[t], x2s[t], x3s[t], pes[t] = x1, x2, x3, pe
        if decided:
            settle(wet)
        else:
            pending.append(t)
    for k in pending:
        pdsi[k] = x3s[k] if x3s[k] != 0 else x1s[k] if abs(x1s[k]) >= abs(x2s[k]) else x2s[k]

    phdi = np.where(x3s == 0, pdsi, x3s)
    prob = pes / 100.0
    dry = x3s < 0
    competing = np.where(dry, x1s, x2s)
    bigger = np.where(np.abs(x1s) >= np.abs(x2s), x1s, x2s)
    pmdi = np.where(x3s == 0, bigger,
                    np.where((pes > 0) & (pes < 100), (1 - prob) * x3s + prob * competing, x3s))
    return {"pdsi": pdsi, "phdi": phdi, "pmdi": pmdi, "x1": x1s, "x2": x2s, "x3": x3s,
            "pe": pes}

